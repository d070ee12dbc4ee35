"""Per-province economic report on Spark.

Raw comma-separated loan, real-estate and online-shopping lines are cleaned,
totalled per province and joined with fiscal revenue into one report in
units of 10^8 yuan.  Every step is a DataFrame job built from Spark's own
expressions.
"""
