"""General DataFrame operators.

Each takes and returns DataFrames and is written so that no step funnels a
whole table, a whole group or an unbounded value set through one task or the
driver: ranks and quantiles work on range buckets of distinct values, shares
attach one-row totals as scalar subqueries, and hot keys are left to map-side
partial aggregation and adaptive skew-join splitting.
"""
