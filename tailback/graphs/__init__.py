"""Graph algorithms on edge DataFrames with the columns `src` and `dst`.

Road networks have paths of many thousands of edges, so one Spark job per hop does not scale. These
algorithms partition the graph into blocks of bounded size, traverse each block in a single task,
and use shuffles and joins between blocks. Every step is checkpointed to the shared directory.
"""
