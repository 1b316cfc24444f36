"""Reference values for the city: borough names, coordinate bounds, statuses and age buckets."""

BOROUGHS = ("Marlowick", "Brennoch", "Quillhaven", "Dravenport", "Sorrel Skerry")

# Uppercased placeholder values that the source uses for an unknown borough.
BOROUGH_PLACEHOLDERS = ("UNSPECIFIED", "NA", "N/A")

# Inclusive bounds of the city in degrees, as exact decimals.
LATITUDE_BOUNDS = ("40.4", "41.0")
LONGITUDE_BOUNDS = ("-74.3", "-73.7")

# Cleaned status values: completed, active, and the full set documented by the source.
DONE_STATUSES = ("Closed", "Resolved")
ACTIVE_STATUSES = ("Open", "Pending", "Started", "In Progress", "Assigned")
DOCUMENTED_STATUSES = (
    "Open",
    "Closed",
    "In Progress",
    "Assigned",
    "Pending",
    "Started",
    "Unspecified",
)

# Maps each age bucket to a SQL condition on the age in days. The first match applies.
AGE_BUCKETS = {
    "Same Day": "= 0",
    "Same Week": "<= 7",
    "Within Month": "<= 30",
    "Within Quarter": "<= 90",
    "Over Quarter": "> 90",
}
