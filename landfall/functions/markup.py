"""Display formatting for event descriptions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace

from landfall.functions.columns import ColumnOrName

# Regex patterns for the inline headings in the Spanish ticket catalog.
SPANISH_HEADINGS = (
    "Que vas a disfrutar",
    "Información( adicional)?:?",
    "Descripción",
    "Intérpretes?:?",
    "Programa Candlelight[a-zA-Z0-9 ]*:",
    "Opiniones.*💬",
)
# Code points that the catalog uses as bullets. The U+24C2-U+1F251 range also matches CJK characters.
EMOJI = r"[\x{23F3}\x{24C2}-\x{1F251}\x{1F300}-\x{1F64F}\x{1F680}-\x{1FAFF}]"
_HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def light_markup_to_html(text: ColumnOrName, escape: bool = True) -> Column:
    """Render newlines as <br/> and **bold** as <b>. Feed text is untrusted, so it is escaped first by default."""
    replacements = {**(_HTML_ESCAPES if escape else {}), "\n": "<br/>"}
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return regexp_replace(text, r"(?s)\*\*(.*?)\*\*", "<b>$1</b>")


def break_sections(
    text: ColumnOrName, headings: Sequence[str] = SPANISH_HEADINGS
) -> Column:
    """Put each heading on its own line after a blank line, and insert a newline before each run of emoji."""
    # (?d) lets the dot match everything but a line feed.
    with_headings = regexp_replace(text, "(?d)" + "|".join(headings), "\n\n$0\n")
    return regexp_replace(with_headings, EMOJI + "++", "\n$0")
