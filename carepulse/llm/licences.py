"""Finding licence texts by their canonical digest.

Copies of a licence differ in case, punctuation, line breaks, spelling and in
the copyright line that names the holder. A canonical form removes these
differences, and its digest is looked up among the digests of known licences.
Both whole texts and single lines are looked up, as documents carry licences
in full or as a one-line notice.
"""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that licence texts use for the same word, after lower-casing.
EQUIVALENT_SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "acknowledgement": "acknowledgment", "merchantibility": "merchantability", "organisation": "organization",
    "authorisation": "authorization", "favour": "favor", "judgement": "judgment", "whilst": "while",
    "noninfringement": "non infringement", "https": "http",
}
# Lines that state who holds the copyright: they name a year, a sign, a placeholder or a holder in capitals.
# Wrapped text can also begin a line with "copyright", as in "copyright notice and this permission notice"; that stays.
COPYRIGHT_LINES = (
    r"(?m)^[^\w\n]*(?:(?i:copyright)\b(?=[^\n]*(?:\b[12]\d{3}\b|\([cC]\)|©|<|\[|\{))|Copyright\s+(?:by\s+)?\p{Lu}\w*\p{Ll}|\([cC]\)\s|©)[^\n]*$"
    r"|^[^\w\n]*(?i:all rights reserved)[^\w\n]*$"
)


def canonical(text: Column) -> Column:
    """Lower-case words of a text with one spelling each, without copyright lines."""
    lines = F.regexp_replace(text, COPYRIGHT_LINES, " ")
    words = F.regexp_replace(F.lower(lines), r"[^\p{L}\p{N}]+", " ")
    pattern = r"\b(" + "|".join(EQUIVALENT_SPELLINGS) + r")\b"
    plain = words
    for spelling, common in EQUIVALENT_SPELLINGS.items():
        plain = F.regexp_replace(plain, rf"\b{spelling}\b", common)
    # Most texts hold none of these words; one search spares them the replacements.
    return F.trim(F.when(words.rlike(pattern), plain).otherwise(words))


def _variants(text: str, titles: list[str], wordings: list[tuple[str, str]]) -> set[str]:
    """A licence text under each of its titles and without one, in each wording, with and without its appendix."""
    texts = {text.strip()}
    for usual, other in wordings:
        found = re.compile(r"\s+".join(map(re.escape, usual.split())))
        texts |= {found.sub(other, t) for t in texts}
    for t in list(texts):
        if end := re.search(r"END OF TERMS AND CONDITIONS", t):
            texts |= {t[: end.start()], t[: end.end()]}
    if titles:
        own = next((title for title in titles if text.strip().startswith(title + "\n")), "")
        texts = {f"{title}\n{t[len(own):]}" for t in texts for title in ["", *titles]}
    return texts


def known_licences(spark: SparkSession) -> DataFrame:
    """The licence texts and notices that come with the package: ``licence``, ``kind`` ('text' or 'notice'), ``text``.

    A file holds one text; what follows ``~`` in its name tells texts of one licence apart.
    """
    folder = Path(__file__).parent / "licence_texts"

    def lines(name: str) -> list[list[str]]:
        return [line.split("\t") for line in (folder / name).read_text().splitlines() if "\t" in line]

    rows = []
    for path in sorted(folder.glob("*.txt")):
        if path.name not in ("notices.txt", "titles.txt", "wordings.txt"):
            licence = path.stem.partition("~")[0]
            titles = [title for name, title in lines("titles.txt") if name == licence]
            wordings = [(usual, other) for name, usual, other in lines("wordings.txt") if name == licence]
            rows += [(licence, "text", text) for text in sorted(_variants(path.read_text(), titles, wordings))]
    rows += [(licence, "notice", notice) for licence, notice in lines("notices.txt")]
    return spark.createDataFrame(rows, "licence string, kind string, text string")


def telling_words(canonical_texts: list[str]) -> str:
    """A regular expression that each of the texts matches in any spelling, of as few words as a greedy choice finds.

    Lines without a match equal none of the texts, so they need no digest.
    """
    spellings: dict[str, list[str]] = {}
    for spelling, common in EQUIVALENT_SPELLINGS.items():
        for word in common.split():
            spellings.setdefault(word, []).append(spelling)
    left, chosen = [set(text.split()) for text in canonical_texts], []
    while left:
        counts = Counter(word for words in left for word in words)
        best = min(counts, key=lambda word: (-counts[word], -len(word), word))
        chosen += [best, *spellings.get(best, [])]
        left = [words for words in left if best not in words]
    return r"(?iu)(?<![\p{L}\p{N}])(?:" + "|".join(chosen) + r")(?![\p{L}\p{N}])" if chosen else r"(?!)"


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Look up every document: ``doc_id``, ``digest``, ``licence`` and ``notices``.

    ``digest`` is that of the canonical whole text and ``licence`` the known
    licence with that digest (NULL if none; of several names the first).
    ``notices`` lists the known licences that single lines of the text equal,
    sorted, each once. NULL texts and texts without a word have neither. Each
    row is looked up by itself, also where ``doc_id`` repeats.
    """
    canon = known.select("licence", canonical(F.col("text")).alias("canonical")).where("canonical <> ''")
    table = canon.groupBy(F.sha2("canonical", 256).alias("digest")).agg(F.min("licence").alias("licence"))
    # The known licences are a list kept with the package, at most some thousands of rows.
    by_digest = F.create_map(*[F.lit(x) for row in table.collect() for x in row]) if table.take(1) else F.lit(None)
    telling = telling_words([row.canonical for row in canon.distinct().collect()])
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line.rlike(telling))
    found = F.transform(lines, lambda line: by_digest[F.sha2(canonical(line), 256)])
    return (
        docs.select("doc_id", canonical(F.col("text")).alias("canonical"), F.array_sort(F.array_distinct(F.array_compact(found))).alias("notices"))
        .select("doc_id", F.when(F.col("canonical") != "", F.sha2("canonical", 256)).alias("digest"), F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
        .join(F.broadcast(table), "digest", "left")
        .select("doc_id", "digest", "licence", "notices")
    )
