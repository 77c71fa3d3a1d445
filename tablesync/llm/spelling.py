"""Spelling variants of the words of a corpus, by PartEnum signatures.

One inserted, deleted or replaced letter changes the multiset of a word's letters in two places at
most. The letters are dealt into a few parts. Two near words therefore agree once the letters of some
two parts are left out, and every pair of parts gives one such signature. The edit also leaves one
half of the word as it is, so a signature is joined with either half. Near words are found by joining
equal signatures and comparing the words themselves; none is missed.
"""

from __future__ import annotations

from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.staging import stage
from tablesync.workspace import new_run_dir

#: A word is a run of Latin letters, with or without accents.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Letters from frequent to rare, as they are dealt into parts, so that each part gets some of both.
BY_FREQUENCY = "etaoinsrhldcumfpgwybvkxjqz" + "".join(map(chr, range(0xC0, 0x100)))
#: Parts of the alphabet. More make signatures more telling, and more numerous: one for each pair.
PARTS = 3


def count_words(docs: DataFrame, least_letters: int = 5, least_count: int = 3, text: str = "text") -> DataFrame:
    """Each ``word`` of a corpus, with A-Z in lower case, and its number of occurrences ``n``; null
    texts have no words."""
    found = docs.select(F.explode(F.regexp_extract_all(F.col(f"`{text}`").cast("string"), F.lit(LETTERS), F.lit(0))).alias("found"))
    counted = found.where(F.length("found") >= least_letters).groupBy("found").agg(F.count("*").alias("n"))
    lowered = F.translate("found", ascii_uppercase, ascii_lowercase)  # once for each spelling, not for each occurrence
    return counted.groupBy(lowered.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _signatures(word: Column, letters: Column) -> Column:
    """Hashes of the sorted ``letters`` of a word without those of two parts, for every two parts, each with
    one half of the word. Which letters are a half depends on the shorter word of a pair, so each word
    has signatures for being that one, or as long, and others for being ``longer`` by one."""
    rests = [F.translate(letters, BY_FREQUENCY[i::PARTS] + BY_FREQUENCY[j::PARTS], "") for i, j in combinations(range(PARTS), 2)]
    signatures = []
    for longer in (False, True):
        size = F.length(word) - int(longer)
        half = F.shiftright(size, 1)
        for side, part in enumerate((F.left(word, half), F.right(word, size - half))):
            hashes = [F.xxhash64(F.lit(side), F.lit(pair), size, part, rest) for pair, rest in enumerate(rests)]
            signatures += [F.struct(F.lit(longer).alias("longer"), h.alias("signature")) for h in hashes]
    return F.array(*signatures)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``word`` and ``near``, in both directions, that differ by one inserted, deleted or
    replaced code point, with their counts ``n`` and ``near_n``."""
    # As many partitions as the session wants: comparing takes long for its bytes, so Spark shouldn't join them.
    partitions = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_letters = words.withColumn("letters", F.array_join(F.sort_array(F.split("word", "")), "")).repartition(partitions)
    signed = sorted_letters.select("word", "n", F.explode(_signatures(F.col("word"), F.col("letters"))).alias("s")).select("word", "n", "s.*")
    a = signed.where("not longer").select("signature", F.col("word").alias("a"), F.col("n").alias("a_n"))
    b = signed.select("signature", "longer", F.col("word").alias("b"), F.col("n").alias("b_n"))
    near = (F.col("longer") | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1)
    found = a.repartition(partitions, "signature").join(b.repartition(partitions, "signature"), "signature").where(near).select("a", "b", "a_n", "b_n").distinct()
    found = stage(found, new_run_dir(words.sparkSession, "near-words"))
    both = [found.select(F.col(x).alias("word"), F.col(y).alias("near"), F.col(f"{x}_n").alias("n"), F.col(f"{y}_n").alias("near_n")) for x, y in ("ab", "ba")]
    return both[0].union(both[1])


def spelling_variants(words: DataFrame, ratio: float = 2.0) -> DataFrame:
    """For each ``word`` with its count ``n`` the word that it is a variant of.

    ``form`` is the near word (see ``near_words``) with the largest count, of equal counts the first
    in code-point order, if that count ``form_n`` is at least ``ratio`` times the word's own; else both
    are null. ``n_near`` counts the near words. ``root`` is where the forms of forms end, or the word
    itself. Each word must have one row, as ``count_words`` gives it; rows with a null word are left
    out. ``ratio`` must be over 1, so that forms never lead in a circle.
    """
    if ratio <= 1:
        raise ValueError("ratio must be over 1")
    folder = new_run_dir(words.sparkSession, "spelling")
    words = stage(words.where("word is not null").select("word", "n"), f"{folder}/words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("below"), "near")).alias("best"))
    chosen = -F.col("best.below") >= ratio * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(chosen, F.col("best.near")).alias("form"), F.when(chosen, -F.col("best.below")).alias("form_n")
    )
    forms = stage(forms, f"{folder}/forms")
    roots = _followed(forms.where("form is not null").select("word", F.col("form").alias("root")), folder)
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _followed(links: DataFrame, folder: str) -> DataFrame:
    """Each word with the last word that its links lead to. A round doubles the steps taken."""
    links, number = stage(links, f"{folder}/roots-0"), 0
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = links.join(onward, "root", "left")
        if joined.where("further is not null").isEmpty():
            return links
        number += 1
        links = stage(joined.select("word", F.coalesce("further", "root").alias("root")), f"{folder}/roots-{number}")
