"""Column-expression helpers shared by the operators.

Everything here builds native Spark expressions, so it stays inside
whole-stage code generation; nothing runs Python per row.
"""

from songlake.functions.ids import foreign_id_int, foreign_id_text, foreign_id_token, parse_int32
from songlake.functions.keys import match_key, no_match_key, usable
from songlake.functions.text import bracket_line, cut_utf8, cut_utf8_elements, pair_line

__all__ = [
    "bracket_line",
    "cut_utf8",
    "cut_utf8_elements",
    "foreign_id_int",
    "foreign_id_text",
    "foreign_id_token",
    "match_key",
    "no_match_key",
    "pair_line",
    "parse_int32",
    "usable",
]
