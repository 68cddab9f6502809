"""Spark SQL expressions for classifying clickstream hits in the activity table."""

IS_VIEW = "event_type = '0'"
IS_SEARCH_VIEW = f"{IS_VIEW} AND previous_hit_page_name = 'search results'"
IS_ARTICLE_VIEW = f"{IS_VIEW} AND content_id != ''"
HAS_SESSION = "session_id != ''"

# Dwell time in seconds if finite and positive, otherwise null. Spark orders NaN above infinity.
VALID_DWELL_SECS = "if(time_spent_secs > 0 AND time_spent_secs < double('Infinity'), time_spent_secs, NULL)"
