"""wardflow: Spark-native ETL for hospital-encounter extracts.

Raw extracts land as all-string tables (or as the physical lines of CSV
files).  wardflow turns them into a bronze layer with placeholder tokens
nulled, audits their quality, cleans and enriches them into a typed silver
table, and computes readmission and length-of-stay summaries.  Every step is
a DataFrame -> DataFrame transformation made of native Spark expressions.
"""

__all__ = ["schema"]
