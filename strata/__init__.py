"""strata: layered (raw -> Bronze -> Silver -> Gold) batch analytics on Spark.

Raw daily drops of a retail order system are landed with lineage, cleaned and
deduplicated per batch, conformed into one fact and two dimensions, checked by a
data-quality gate and aggregated into marts over the whole history.  Every step
is a DataFrame -> DataFrame operator built from Spark's own functions, so the
plans stay inside Catalyst and whole-stage code generation.
"""

__all__ = ["rules"]
