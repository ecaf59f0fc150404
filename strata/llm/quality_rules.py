"""Quality rules: repetition counts and divergence from language references.

A text's histograms over character classes and over common words are compared
with those of each reference language by Jensen-Shannon distance (base 2, so 0
to 1). The nearest language counts, whichever of them a text is labelled with.
A text labelled with a language that has no reference gets no word distance, as
the common words of other languages say nothing about it. Histograms of short texts are noise; a text below the least
length is judged on the repetition rules alone. Everything is built-in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Frequent function words by language.
COMMON_WORDS = {
    "en": "the of and to in a is that it for on was be with as this by are from an".split(),
    "de": "der die und in den von zu das mit sich des auf ist im dem nicht ein eine als auch".split(),
    "fr": "de la le et les des en un du une que est dans qui par pour au il sur ne".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al".split(),
}
SPACES = r"\x20\x09-\x0D"
TRIM = r"' \u0009\u000A\u000B\u000C\u000D'"
SYMBOLS = "[#*$%&|<>]"
# Character classes counted by pattern, besides symbols, white space and all other characters.
CLASSES = ("[A-ZÀ-ÖØ-Þ]+", "[0-9]+", "[!(),./:;?@_{}~+=-]+")


def let(value: str, name: str, body: str) -> str:
    """SQL that evaluates ``value`` once and uses it as ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _codes(words: dict[str, list[str]]) -> dict[str, str]:
    """One character for each distinct common word."""
    return {w: chr(0x100 + i) for i, w in enumerate(sorted({w for ws in words.values() for w in ws}))}


def _words(text: str) -> str:
    return f"if(btrim({text}, {TRIM}) = '', array(), split(btrim({text}, {TRIM}), '[{SPACES}]+'))".replace("\\x", "\\\\x")


def _word_histogram(codes: dict[str, str]) -> str:
    longest = max(len(w.encode()) for w in codes)
    lookup = "map(" + ", ".join(f"'{w}', '{c}'" for w, c in codes.items()) + ")"
    listed = ", ".join(f"'{w}'" for w in codes)
    marks = (f"array_join(transform(words, w -> if(octet_length(w) <= {longest}, "
             + let("lower(w)", "v", f"if(v in ({listed}), element_at({lookup}, v), '')") + ", '')), '')")
    letters = "array(" + ", ".join(f"'{c}'" for c in codes.values()) + ")"
    return let(marks, "m", f"transform({letters}, c -> length(m) - length(replace(m, c, '')))")


def _class_histogram() -> str:
    counts = ", ".join(f"length(body) - length(regexp_replace(body, '{c}', ''))" for c in CLASSES)
    return let(f"array({counts}, n_symbols, length(body) - word_chars)", "c",
               "concat(c, array(length(body) - aggregate(c, 0, (s, x) -> s + x)))")


def repeated_words(window: int) -> str:
    """Words inside ``window``-word windows that occur at least twice in the text."""
    hashed = ", ".join(f"w[i + {k}]" for k in range(window))
    windows = let("words", "w", f"transform(sequence(0, size(w) - {window}), i -> xxhash64({hashed}))")
    order = "array_sort(transform(h, (x, i) -> struct(x, i)))"
    twice = let(order, "s", "sort_array(filter(transform(s, (x, i) -> if((i > 0 and s[i - 1].x = x.x) or "
                            "(i < size(s) - 1 and s[i + 1].x = x.x), x.i, -1)), p -> p >= 0))")
    covered = (f"aggregate({twice}, struct(-{window} as last, 0 as n), "
               f"(a, p) -> struct(p as last, a.n + least({window}, p - a.last) as n)).n")
    return (f"if(size(words) <= {window}, 0, "
            + let(windows, "h", f"if(size(array_distinct(h)) = size(h), 0, {covered})") + ")")


def _distance(histogram: str, reference: list[float]) -> str:
    """Jensen-Shannon distance of a histogram of counts from a reference distribution."""
    other = "array(" + ", ".join(f"{x!r}D" for x in reference) + ")"
    part = "if(x > 0, x * log2(2 * x / (x + y)), 0D) + if(y > 0, y * log2(2 * y / (x + y)), 0D)"
    return let(f"aggregate({histogram}, 0D, (s, x) -> s + x)", "n",
               f"if(n = 0, 1D, sqrt(greatest(0D, aggregate(zip_with({histogram}, {other}, (c, y) -> "
               + let("c / n", "x", part) + "), 0D, (s, x) -> s + x) / 2)))")


def _over_words(result: str) -> str:
    """SQL that gives ``result`` the text (null: empty), its words, their length and the symbols.

    Each value is bound once inside one expression, so a filter on the result
    that Spark moves down does not compute them again.
    """
    symbols = f"length(body) - length(regexp_replace(body, '{SYMBOLS}', ''))"
    return let("coalesce(text, '')", "body", let(_words("body"), "words", let(
        "length(array_join(words, ''))", "word_chars", let(symbols, "n_symbols", result))))


def language_references(docs: DataFrame, words: dict[str, list[str]] = COMMON_WORDS) -> dict[str, tuple[list[float], list[float]]]:
    """{language: (class shares, common-word shares)} over all texts labelled with it.

    Only languages with a word list count, so the result has at most that many
    entries. A language without texts, or whose texts hold none of the words,
    gets no reference.
    """
    codes = _codes(words)
    both = F.expr(_over_words(f"concat({_class_histogram()}, {_word_histogram(codes)})"))
    sums = (docs.filter(F.col("lang").isin(*words)).select("lang", F.posexplode(both).alias("bin", "n"))
            .groupBy("lang", "bin").agg(F.sum("n").alias("n")))
    found: dict[str, dict[int, int]] = {}
    split = len(CLASSES) + 3
    for r in sums.collect():
        found.setdefault(r.lang, {})[r.bin] = r.n
    out = {}
    for lang, n in sorted(found.items()):
        counts = [n.get(b, 0) for b in range(split + len(codes))]
        a, b = counts[:split], counts[split:]
        if sum(a) and sum(b):
            out[lang] = [x / sum(a) for x in a], [x / sum(b) for x in b]
    return out


def _verdict(references: dict, words: dict[str, list[str]], least_words: int, most_class: float, most_word: float, labelled: bool) -> Column:
    """The whole report on a column ``text``, and ``lang`` if ``labelled``, as one struct."""
    def nearest(histogram: str, k: int) -> str:
        each = [_distance("h", ref[k]) for ref in references.values()]
        if not each:
            return "cast(null as double)"
        return f"if(n_words < {least_words}, null, {let(histogram, 'h', each[0] if len(each) == 1 else f'least({", ".join(each)})')})"

    word_distance = nearest(_word_histogram(_codes(words)), 1)
    if labelled and references:
        listed = ", ".join(f"'{lang}'" for lang in references)
        word_distance = f"if(lang is null or lang in ({listed}), {word_distance}, null)"
    lines = let(f"filter(split(body, '\\n'), l -> btrim(l, {TRIM}) != '')", "l", "size(l) - size(array_distinct(l))")
    kept = f"not base_failed and coalesce(class_distance, 0D) <= {most_class} and coalesce(word_distance, 0D) <= {most_word}"
    parts = {
        "n_words": "cast(n_words as bigint)", "word_chars": "cast(word_chars as bigint)", "n_symbols": "cast(n_symbols as bigint)",
        "n_dup_lines": f"cast({lines} as bigint)", "n_repeat_words": "cast(n_repeat_words as bigint)", "base_failed": "base_failed",
        "class_distance": "class_distance", "word_distance": "word_distance", "kept": kept,
    }
    out = "named_struct(" + ", ".join(f"'{k}', {v}" for k, v in parts.items()) + ")"
    for name, value in reversed({
        "n_words": "size(words)", "n_repeat_words": repeated_words(5),
        "base_failed": "n_words < 10 or 100 * n_repeat_words > 20 * n_words",
        "class_distance": nearest(_class_histogram(), 0), "word_distance": word_distance,
    }.items()):
        out = let(value, name, out)
    return F.expr(_over_words(out))


def quality_report(docs: DataFrame, references: dict | None = None, words: dict[str, list[str]] = COMMON_WORDS,
                   least_words: int = 60, most_class: float = 0.3, most_word: float = 0.7) -> DataFrame:
    """(doc_id, counts, distances, verdict), one row per row of ``docs``.

    ``references`` come from :func:`language_references`; without them they are
    taken from ``docs``. A null text counts as empty and fails, as does any text
    under ten words or with over a fifth of its words in repeated five-word
    windows. Distances are null below ``least_words`` words or when there is no
    reference, the word distance also where ``lang`` names a language without one,
    and then reject nothing. Other columns are ignored.
    """
    references = language_references(docs, words) if references is None else references
    verdict = _verdict(references, words, least_words, most_class, most_word, "lang" in docs.columns)
    return docs.select("doc_id", verdict.alias("verdict")).select("doc_id", "verdict.*")


def keep_quality(docs: DataFrame, references: dict | None = None, words: dict[str, list[str]] = COMMON_WORDS,
                 least_words: int = 60, most_class: float = 0.3, most_word: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with all their columns."""
    references = language_references(docs, words) if references is None else references
    return docs.filter(_verdict(references, words, least_words, most_class, most_word, "lang" in docs.columns)["kept"])
