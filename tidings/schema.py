"""Column sets of the article tables."""

from __future__ import annotations

# The twelve canonical article columns, in their canonical order.
CANONICAL_COLUMNS = (
    "source_name",
    "title",
    "description",
    "url",
    "published_at",
    "fetched_at",
    "country",
    "category",
    "domain",
    "language",
    "social_image",
    "source_system",
)

# Text columns of a landed article file: the canonical ones plus the two that
# some feeds add and the merge drops.
LANDED_TEXT_COLUMNS = CANONICAL_COLUMNS + ("author", "topic_country")

# Text columns of the accumulated article history, in stored (sorted) order.
HISTORY_TEXT_COLUMNS = tuple(sorted(LANDED_TEXT_COLUMNS))

# Columns of a cleaned article, in output order.
CLEAN_COLUMNS = (
    "url",
    "source_name",
    "title",
    "description",
    "published_at",
    "fetched_at",
    "country",
    "category",
    "domain",
    "language",
    "social_image",
    "source_system",
)

# Display columns of the explorer.
DISPLAY_COLUMNS = (
    "url",
    "source_name",
    "title",
    "description",
    "published_at",
    "country",
    "category",
    "domain",
    "language",
    "social_image",
    "source_system",
)

# Feed labels, in the priority order used when accumulating history.
FEED_PRIORITY = ("NewsAPI", "GDELT", "WorldNewsAPI", "Unknown")

# File names of earlier pipeline outputs that a feed scan must not read back.
OUTPUT_FILE_NAMES = ("combined_news.csv", "cleaned_news.csv", "old_combined.csv", "old_cleaned.csv")
