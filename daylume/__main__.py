from daylume.cli import main

main()
