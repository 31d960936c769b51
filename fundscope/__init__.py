"""fundscope: analytics of publicly funded projects on Spark DataFrames.

The package refreshes open-data sources (version probes, archive landing and
unpacking), loads project extracts into typed tables, and computes the
analyses a funding dashboard needs: schedule delays and critical phases,
finance indicators, pandemic-period comparisons, territorial comparisons,
delay prediction with MLlib, and the beneficiary-implementer graph.

Every operator takes and returns DataFrames; `fundscope.plans` wires the
operators to tables stored as Parquet in one folder.
"""

AS_OF = "2024-06-30"
