"""Jobs over a folder of stored tables: each function takes (spark, folder).

The functions read the input tables with their declared schemas, reduce the
project extract to current rows where a job needs them, and return the
result DataFrame lazily; nothing is collected to the driver.
"""
