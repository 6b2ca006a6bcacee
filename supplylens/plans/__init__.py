"""The reports: star-schema KPIs, delivery reports and dashboard views.

Every report is a function of DataFrames that returns a lazy DataFrame. The
inputs are already de-duplicated frames (current orders, distinct shipments
and snapshots, valid order lines) produced by ``supplylens.operators.dedupe``.
"""
