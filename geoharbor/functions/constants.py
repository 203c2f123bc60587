"""Fixed lists the analysis uses, with their default values."""

# The 13 kept amenities, in plot order (also the amenity series colour order).
KEPT_AMENITIES = (
    "atm", "bank", "college", "ferry_terminal", "library", "police", "pub",
    "school", "theatre", "dentist", "fast_food", "parking", "pharmacy",
)

# City spellings plotted per city, in plot order; each maps to its series.
# Two pairs of spellings merge into one series (Langley, North Vancouver).
PLOT_CITY_SERIES = (
    ("Vancouver", "Vancouver"),
    ("Surrey", "Surrey"),
    ("Burnaby", "Burnaby"),
    ("Abbotsford", "Abbotsford"),
    ("Richmond", "Richmond"),
    ("Delta", "Delta"),
    ("Coquitlam", "Coquitlam"),
    ("Township of Langley", "Langley"),
    ("City of Langley", "Langley"),
    ("New Westminster", "New Westminster"),
    ("West Vancouver", "West Vancouver"),
    ("District of North Vancouver", "North Vancouver"),
    ("North Vancouver", "North Vancouver"),
    ("Port Coquitlam", "Port Coquitlam"),
    ("Port Moody", "Port Moody"),
    ("Maple Ridge", "Maple Ridge"),
    ("Mission", "Mission"),
    ("Electoral Area A", "Electoral Area A"),
    ("White Rock", "White Rock"),
)

# Alias spellings merged into one city name.
CITY_ALIASES = {
    "Township of Langley": "Langley",
    "City of Langley": "Langley",
    "District of North Vancouver": "North Vancouver",
    "North Vancouver": "North Vancouver",
}

# Cities with at most this many analysis rows are left out of the city plot.
POPULARITY_THRESHOLD = 20

# The sentinel for a point whose city is not known.
UNKNOWN = "unknown"

# Default lookup endpoint for the work list; it carries no credential.
DEFAULT_GEOCODER_URL = "https://geocoder.invalid/v1/geocode/reverse"

# File name endings of JPEG photos, as the photo jobs accept them.
JPEG_SUFFIXES = (".jpg", ".jpeg", ".JPG", ".JPEG")
