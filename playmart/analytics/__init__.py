"""Analytics reports on song plays, listeners and listening times.

Functions that take ``facts`` expect a subset of the fact columns plus a weight column, ``n_facts``.
In ``plans.star``, ``to_weighted_facts`` builds this input from the stored fact table, while
``get_weighted_facts`` and ``get_aggregated_facts`` build it directly from staging.
"""
