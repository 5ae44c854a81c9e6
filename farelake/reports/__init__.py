"""Read-only audits and analyses. Each takes DataFrames and returns a DataFrame.

They report on data as is, so an invalid ride id does not fail them. All of them aggregate before
any join or window, so that a hot ride id, location or vendor does not cause task skew.
"""
