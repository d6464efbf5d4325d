"""The jobs. Each takes a session and the folder of input tables and returns its result as a DataFrame.

Jobs that deliver more than their result (exports, quarantines, reports) take an ``output_dir`` for those tables.
"""
