"""Row-level business rules, written as Spark SQL expression strings.

Strings work in `where`, `selectExpr`, `F.expr` and `spark.sql`, in both batch and streaming, and
a whole expression reaches the JVM in one Py4J call instead of one per arithmetic operator. Always
embed values with `sql.literal`.
"""
