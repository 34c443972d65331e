"""Business logic, from weekly sales to channel recommendations.

Functions that take DataFrames are reusable transformations. Functions that take ``(spark, data_dir)`` are
end-to-end queries over the input tables in that directory.
"""
