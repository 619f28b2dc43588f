"""Reusable DataFrame -> DataFrame operators.

None of them collects data rows to the driver.  Hot keys are split with
salting, aggregations are partial (map-side) before their shuffle, and a
side is broadcast only when its size is bounded by construction or checked.
"""
