"""Jobs: each reads the input tables from a folder, runs one plan and writes its outputs.

Every public function here takes ``(spark, tables_dir)`` and returns the job's result
as a DataFrame; jobs that store data write under a fresh folder of the cluster's
shared checkpoint folder and return what they wrote, read back from storage.
"""
