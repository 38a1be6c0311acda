"""Extract visible text from web pages and label each page using the quality rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlake.llm.line_cleaning import QualityRules, assess_text

# Elements whose content is not rendered, and block elements that start or end a line.
_HIDDEN_CONTENT_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|template|title)\b.*?(?:</\1\s*+>|\z)"
)
_BLOCK_TAG_PATTERN = (
    "article|aside|blockquote|br|div|footer|h[1-6]|header|li|main|nav|p|pre|section|tr"
)

# Entities produced by HTML escaping. The ampersand must come last to avoid double unescaping.
_HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
    "&amp;": "&",
}


def extract_visible_text(html: Column) -> Column:
    """Strip HTML markup, putting each block element on its own line. Nulls are preserved."""
    text = F.regexp_replace(html, _HIDDEN_CONTENT_PATTERN, "")
    text = F.regexp_replace(text, rf"(?i)</?(?:{_BLOCK_TAG_PATTERN})\b[^<>]*+>", "\n")
    text = F.regexp_replace(text, r"<[A-Za-z/!][^<>]*+>", "")
    for entity, character in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def label_page_quality(
    pages: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``url`` and a ``bad`` flag: true if ``html`` fails the rules, null if it is null."""
    is_rejected = ~assess_text(extract_visible_text(F.col("html")), rules)["kept"]
    return pages.select(
        "url", F.when(F.col("html").isNotNull(), is_rejected).alias("bad")
    )
