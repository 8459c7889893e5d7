"""Jobs: each public function takes (spark, root) and returns a DataFrame.

``root`` is the folder holding one Parquet dataset per table name.
"""
