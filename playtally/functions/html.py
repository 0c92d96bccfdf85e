"""Rendering of reports into message bodies, as one string expression over all reports."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    format_string,
    lit,
    replace,
    transform,
)

# The three tags that a template is written with.
LOOP_START = "{% for item in wrapped %}"
ITEM_PLACEHOLDER = "{{item}}"
LOOP_END = "{% endfor %}"

# HTML entities; the ampersand comes first so that the others are not escaped twice.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}


class TemplateError(ValueError):
    """The message template is missing or is not exactly one loop over the report."""


@dataclass(frozen=True)
class Layout:
    """A template cut at its loop tags: `body` is repeated for each entry of a report."""

    head: str
    body: str
    tail: str

    @classmethod
    def from_template(cls, template: str) -> "Layout":
        head, _, rest = template.partition(LOOP_START)
        body, closed, tail = rest.partition(LOOP_END)
        if (
            template.count(LOOP_START) != 1
            or template.count(LOOP_END) != 1
            or not closed
            or ITEM_PLACEHOLDER not in body
        ):
            raise TemplateError(
                f"a template needs exactly one {LOOP_START} ... {ITEM_PLACEHOLDER} ... {LOOP_END}"
            )
        return cls(head, body, tail)


def escape_html(text: Column) -> Column:
    """Replace the five characters that have a meaning in HTML by their entities."""
    for character, entity in _HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def render_html(layout: Layout, entries: Column) -> Column:
    """Fill `layout` with a report's entries. Names are escaped, and tags inside them stay as they are."""

    def line(entry: Column) -> Column:
        quoted = concat(lit("'"), escape_html(entry["artist_name"]), lit("'"))
        name = coalesce(quoted, lit("None"))
        item = format_string("{'artist_name': %s, 'count': %d}", name, entry["count"])
        return replace(lit(layout.body), lit(ITEM_PLACEHOLDER), item)

    return concat(
        lit(layout.head), array_join(transform(entries, line), ""), lit(layout.tail)
    )
