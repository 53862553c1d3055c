"""Jobs over a folder of tables: each function takes ``(spark, folder)`` and returns a DataFrame.

The per-workload modules read the tables they need, run the operators and, for the
end-to-end jobs, write their models and side reports below the session's shared folder.
"""
