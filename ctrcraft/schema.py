"""Column lists and default parameters shared by the jobs."""

# The ten packed weighted lists of a user profile, in table order.
USER_LIST_COLUMNS = [
    "style_clicks", "style_atimes", "search_style_atimes",
    "type_clicks", "type_atimes", "search_type_atimes",
    "area_clicks", "area_atimes", "search_area_atimes",
    "sectionid_clicks",
]

# Categorical card token columns (comma-separated tokens).
CARD_TOKEN_COLUMNS = ["fcid", "areaid", "styleid", "typeid"]

# Numeric card exposure columns (whole counts or seconds, as text).
CARD_COUNT_COLUMNS = ["displaycnt", "vvcnt", "vvsec", "funclickcnt", "conclickcnt"]

# The nineteen encoded cells of a labelled sample, user side then card side.
SAMPLE_FEATURE_COLUMNS = USER_LIST_COLUMNS + CARD_TOKEN_COLUMNS + CARD_COUNT_COLUMNS

# Fixed cut points for the card counts.
CARD_FIXED_CUTS = {
    "displaycnt": [10.0, 100.0, 1000.0],
    "vvcnt": [10.0, 100.0],
    "vvsec": [60.0, 600.0, 6000.0],
    "funclickcnt": [5.0, 50.0],
    "conclickcnt": [5.0, 50.0],
}

# Fixed cut points for user lists: click counts and attention seconds.
CLICK_CUTS = [30.0, 60.0, 90.0]
ATIME_CUTS = [3000.0, 6000.0, 9000.0]


def user_fixed_cuts():
    """Cuts per user list column: click columns by counts, time columns by seconds."""
    return {c: (CLICK_CUTS if c.endswith("_clicks") else ATIME_CUTS) for c in USER_LIST_COLUMNS}


QUANTILE_BUCKETS = 5
TAGS_PER_USER = 3
CARDS_PER_TAG = 10
ITEMS_PER_CARD = 50
SELECTED_FEATURES = 10
CLASS_CAP = 100_000
SPLIT_SALT = "42:"
# md5 prefixes below this 8-hex-digit threshold go to training: about 80%.
SPLIT_THRESHOLD = "cccccccd"
