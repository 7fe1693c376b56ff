"""DuckDB reference query for the only exact result in :mod:`meterlake.queries.estimates`."""

APPROX_CHATTY_METERS = """
SELECT lcl_id, count(*) AS estimated_count, (sum(count(*)) OVER ())::BIGINT AS total_readings
FROM meter_readings GROUP BY lcl_id QUALIFY estimated_count * 100 >= total_readings
"""
