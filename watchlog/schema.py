"""Names and constants shared by every job.

The raw event files are tab-separated with a header and seventeen text fields.
Values here must match what the delivery system writes, so they are stated once.
"""

from __future__ import annotations

# The seventeen fields of a raw event file, in file order.
EVENT_FIELDS = (
    "userid",
    "projectid",
    "content_id",
    "content_type",
    "originmedium",
    "originname",
    "originsource",
    "trackingid",
    "carouselid",
    "device",
    "value",
    "ts",
    "additionalproperties",
    "tabname",
    "carouselposition",
    "contentposition",
    "Updated_Type",
)

# The header line a regular event file starts with.
EXPECTED_HEADER = "\t".join(EVENT_FIELDS)

# Content types a profile may be restricted to; "all" keeps every type.
SUPPORTED_CONTENT_TYPES = ("movie", "tvepisode", "vod", "all")
INVALID_CONTENT_TYPE = "Invalid content type."

# Error texts for a missing or empty event root.
ROOT_MISSING = "overall_events folder not present"
ROOT_EMPTY = "overall_events folder is empty"

# Viewers' local time is UTC plus five and a half hours.
LOCAL_OFFSET_MINUTES = 330

# Property-bag key holding the audio language the viewer picked.
LANGUAGE_KEY = "selectedAudioLanguage"

# Day folders are "temp_<YYYYMMDD>_00001"; other slots are not regular deliveries.
DAY_FOLDER_PATTERN = r"^temp_([0-9]{8})_00001\z"
# Regular event files are "events_*.csv".
FILE_NAME_PREFIX = "events_"
FILE_NAME_SUFFIX = ".csv"
# Where the day folders live under a project directory.
EVENTS_SUBDIR = ("events", "overall_events")

# Columns that identify a source line; ascending order is arrival order.
SOURCE_KEY = ("folder", "file_name", "line_no")
PAIR_KEY = ("user_id", "content_id")

PROFILE_COLUMNS = ("content_id", "user_id", "selectedAudioLanguage", "mou", "streams", "hour_segment")
ENRICHED_COLUMNS = (
    "folder",
    "file_name",
    "line_no",
    "user_id",
    "content_id",
    "mou",
    "streams",
    "hour_segment",
    "selectedAudioLanguage",
)


def check_content_type(content_type: str) -> str:
    """Return ``content_type`` if a profile can be built for it, else raise ``ValueError``."""
    if content_type not in SUPPORTED_CONTENT_TYPES:
        raise ValueError(INVALID_CONTENT_TYPE)
    return content_type
