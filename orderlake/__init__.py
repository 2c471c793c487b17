"""orderlake: a Spark-native pipeline for daily order exports.

Raw CSV records are validated into a clean silver table and a dead-letter table, with
reasons and warning flags; marts and business questions are built from silver.  See the
README for the layout of the package.
"""
