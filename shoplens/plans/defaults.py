"""Parameters a job uses when the caller gives none.

Reports take the day explicitly in production (the dashboard passes today's
date); these defaults let every job run unattended over a stored span.
"""

# Day reported on when no day is given ('yyyy-MM-dd').
REPORT_DAY = "2025-03-10"

# Zone in which epoch timestamps are split into day, hour and minute.
ZONE = "UTC"

# Keyword searched when none is given, and the page shown.
KEYWORD = "防水"
PAGE = 1
PAGE_SIZE = 10

# Number of busiest hours kept, values kept per facet, facet column.
TOP_HOURS = 10
FACET_SIZE = 5
FACET_COLUMN = "sku_category1_name"

# Membership level a narrowed search keeps.
LEVEL = "3"

# Orders per volume band on the province map.
AREA_BAND_WIDTH = 100

# Arrival time that splits the message log into an earlier and a later batch.
BATCH_CUTOFF = "2025-03-10 00:00:00"
