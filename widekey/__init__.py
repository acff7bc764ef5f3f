"""widekey: turn entity-attribute-value profile data into wide, keyed tables on Spark.

The package reads an id crosswalk, a long table of numbered profile
attributes and a wide profile table keyed by (userid, username); it pairs
legacy accounts with their profiles, routes numbered fields to named
columns and upserts the result under explicit rules for ordering, nulls and
unknown fields, with resumable batches, streaming runs and audit tables.
"""
