"""Ready-made queries over a whole archive, each a function of a session and the archive's folder.

The archive is never changed. A query whose job writes something writes it to the shared scratch folder (see
:mod:`daylume.workspace`); the jobs in :mod:`daylume.jobs` and :mod:`daylume.streaming` take paths of your own.

Next to most queries lies a file ``NAME.sql`` that states the same result in plain DuckDB SQL. The tests compare the
two, and it is the shortest exact description of what the query returns.
"""
