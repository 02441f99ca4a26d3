"""Fill-in-the-middle (FIM) examples (Bavarian et al., 2022), built with one regex per row.

``regexp_count`` counts the units in a text, and a hash of its id picks split points ``a <= b``.
A per-row pattern, ``(unit{a}+)(unit{b-a}+)(.*+)``, captures prefix, middle and suffix in one match,
and the replacement reorders them, each preceded by its sentinel. Possessive quantifiers keep no
backtracking state, so matching is linear in the text length and needs no stack.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import permutations, product
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    format_string,
    least,
    length,
    lit,
    nvl,
    regexp_count,
    regexp_replace,
    sha2,
    struct,
    substring,
    substring_index,
    when,
)

from tastemill.config import require, require_choice

# Each pattern tokenizes any text without gaps. A word includes its leading whitespace.
UNIT_PATTERNS = {
    "word": r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++",
    "line": r"[^\x0A]*+\x0A|[^\x0A]++",
    "character": r"(?s:.)",
}
# Output order of the three parts for each FIM format.
_LAYOUTS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}
_OUTPUT_COLUMNS = ("n_units", "form", "prefix_chars", "middle_chars", "output")


class Sentinels(NamedTuple):
    """Sentinel strings that mark the start of each part, in original text order."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"


@dataclass(frozen=True)
class InfillingTransform:
    """Applies FIM to ``percent`` of texts, using suffix-first order for ``spm_percent`` of them."""

    percent: int = 50
    spm_percent: int = 80
    unit: str = "word"
    sentinels: Sentinels = Sentinels()
    seed: int = 42

    def __post_init__(self) -> None:
        require_choice("unit", self.unit, tuple(UNIT_PATTERNS))
        require(
            all(0 <= p <= 100 for p in (self.percent, self.spm_percent)),
            "percents are 0-100",
        )
        require(
            _are_unambiguous(self.sentinels),
            "no sentinel may hold or overlap a sentinel",
        )

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add ``n_units, form, prefix_chars, middle_chars, output`` to ``doc_id, text`` rows.

        ``form`` is ``psm`` or ``spm``, giving the order of the parts in ``output``, or ``plain``
        for unchanged text, which has null lengths. Texts that are empty or contain a sentinel stay
        plain so that ``restore`` is lossless. Split points may coincide or fall at either end of
        the text, producing empty parts.

        Null text is treated as empty, and long texts are not truncated. Sampling depends only on
        the seed and the id (a null id is treated as the empty string), so duplicate rows get the
        same output. Other columns pass through unless an output column overwrites them. Empty
        input returns an empty DataFrame.
        """
        hash_key = concat(
            lit(f"{self.seed}:"), nvl(col("doc_id").cast("string"), lit(""))
        )
        text = nvl("text", lit(""))
        df = docs.drop(*_OUTPUT_COLUMNS).select(
            struct("*").alias("row"),
            text.alias("text"),
            sha2(hash_key, 256).alias("draws"),
            regexp_count(text, lit(UNIT_PATTERNS[self.unit]))
            .cast("bigint")
            .alias("n_units"),
        )
        df = df.withColumn("form", self._form()).withColumn("output", self._output())
        prefix, middle, _ = self._parts(col("output"))
        is_split = col("form") != "plain"
        length_cols = {
            f"{name}_chars": when(is_split, length(part)).cast("bigint")
            for name, part in {"prefix": prefix, "middle": middle}.items()
        }
        return df.withColumns(length_cols).select("row.*", *_OUTPUT_COLUMNS)

    def restore(self, output: Column, form: Column) -> Column:
        """Reconstruct the original text from the ``output`` and ``form`` of ``transform``."""
        return when(form == "plain", output).otherwise(concat(*self._parts(output)))

    def _form(self) -> Column:
        has_sentinel = reduce(or_, map(col("text").contains, self.sentinels))
        is_plain = (
            (col("n_units") == 0)
            | (_random_uint32(2) % 100 >= self.percent)
            | has_sentinel
        )
        is_spm = _random_uint32(3) % 100 < self.spm_percent
        return when(is_plain, "plain").when(is_spm, "spm").otherwise("psm")

    def _output(self) -> Column:
        split_a, split_b = (
            _random_uint32(index) % (col("n_units") + 1) for index in (0, 1)
        )
        unit_group = f"((?:{UNIT_PATTERNS[self.unit]}){{%s}}+)"
        pattern = format_string(
            rf"\A{unit_group}{unit_group}((?s:.*+))",
            least(split_a, split_b),
            F.abs(split_a - split_b),
        )
        part_templates = {
            part: re.sub(r"[$\\]", r"\\\g<0>", sentinel) + f"${group}"
            for group, (part, sentinel) in enumerate(
                self.sentinels._asdict().items(), start=1
            )
        }
        psm, spm = (
            "".join(map(part_templates.get, _LAYOUTS[form])) for form in ("psm", "spm")
        )
        replacement = when(col("form") == "psm", psm).otherwise(spm)
        rearranged = regexp_replace("text", pattern, replacement)
        return when(col("form") == "plain", col("text")).otherwise(rearranged)

    def _parts(self, output: Column) -> list[Column]:
        """Extract prefix, middle and suffix: the text after each sentinel, up to the next one."""

        def truncate_at(text: Column, sentinel: str) -> Column:
            return substring_index(text, sentinel, 1)

        return [
            reduce(
                truncate_at,
                sorted({*self.sentinels} - {marker}),
                substring_index(output, marker, -1),
            )
            for marker in self.sentinels
        ]


def _random_uint32(index: int) -> Column:
    """Return the unsigned 32-bit integer at ``index`` in the hex digest column ``draws``."""
    return conv(substring("draws", 8 * index + 1, 8), 16, 10).cast("bigint")


def _are_unambiguous(sentinels: Sentinels) -> bool:
    """Check that joining a sentinel to sentinel-free text can never form an extra sentinel."""
    nested = any(left in right for left, right in permutations(sentinels, 2))
    overlapping = any(
        right.startswith(left[offset:])
        for left, right in product(sentinels, repeat=2)
        for offset in range(1, len(left))
    )
    return not nested and not overlapping
