"""Reports on traffic, users and navigation.

Unless documented otherwise, each function takes the raw source collection and cleans it the same
way as replication: keep the first record per key, then drop records without a start time.
"""
