"""Jobs: read a table folder, run operators, write outputs, return a result.

Every job takes ``(spark, root)`` plus keyword options (``as_of``,
``out_dir``, ``seed``...).  Jobs that write use a fresh folder below the
session's checkpoint folder unless given ``out_dir``, and never overwrite.
"""
