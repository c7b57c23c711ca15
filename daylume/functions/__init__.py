"""Column functions. All use built-in Spark expressions and return null for null or unparseable input.

None depends on the session's time zone or ANSI mode.
"""
