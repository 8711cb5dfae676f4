"""Job entry points: each takes a session and the folder of input tables and returns a DataFrame.

The modules group the jobs by subject (actions, sessions, categories, funnel,
areas, ads, reports, streams).  Beside each job, a ``*_SQL`` constant states
its result in DuckDB SQL over the same tables; the tests compare the two.
"""
