"""SQL predicates for business definitions shared across jobs."""

# A song play event. The page must match exactly, including case.
IS_PLAY = "page = 'NextSong'"

# A timestamped event that can be attributed to a user.
IS_USER_EVENT = "user_id IS NOT NULL AND ts IS NOT NULL"

# A timestamped event that can be attributed to a session.
IS_SESSION_EVENT = "session_id IS NOT NULL AND ts IS NOT NULL"


def has_valid_coordinates(latitude_col: str, longitude_col: str) -> str:
    """Return a SQL predicate checking that latitude and longitude, in degrees, are in range."""
    return f"{latitude_col} BETWEEN -90 AND 90 AND {longitude_col} BETWEEN -180 AND 180"
