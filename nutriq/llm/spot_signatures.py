"""Document fingerprints by SpotSigs, with built-in expressions only.

See Theobald, Siddharth and Paepcke, "SpotSigs: robust and efficient near duplicate detection in large web
collections", 2008. Common words occur in prose but hardly in menus and advertisements. So each place where one is
followed by a content word gives a signature: that anchor, and the chain of the next few content words. A document's
fingerprint is its set of signatures.

Sets of very different lengths cannot be alike. Lengths are therefore partitioned such that similar sets lie in the
same or in neighbouring partitions, and all other pairs are pruned without looking at their signatures.
"""

import math
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lit,
    log,
    lower,
    regexp_extract_all,
    sort_array,
    transform,
    when,
    xxhash64,
)

from nutriq.functions.reuse import let
from nutriq.llm.documents import key_columns, text_or_empty
from nutriq.llm.linking import (
    exact_threshold,
    with_canonical_document,
    find_similarity_components,
    build_postings,
    build_prefixes,
)
from nutriq.llm.scratch import lasting, scratch

# Articles, auxiliary verbs, conjunctions and prepositions.
COMMON_WORDS = {
    "en": "a an the this that it am is are was were be been has have had do does did can will "
    "and or but not of to in on at by for from with as",
    "de": "der die das den dem des ein eine einen ist sind war wird hat haben sich "
    "und oder aber nicht als von zu in im auf mit für",
    "es": "el la los las lo un una es son fue ha se su y o pero no que de del al en con por para",
    "fr": "le la les un une des du est sont était il elle et ou mais ne pas que qui de à au en dans sur avec par pour",
}


@dataclass(frozen=True)
class SpotSignatureConfig:
    """A signature is an anchor and a `chain` of content words, of which every `distance`-th is taken."""

    anchors: Collection[str] = frozenset(" ".join(COMMON_WORDS.values()).split())
    chain: int = 2
    distance: int = 1


def signatures(
    text: Column, spots: SpotSignatureConfig = SpotSignatureConfig()
) -> Column:
    """The sorted, distinct 64-bit hashes of the signatures of a non-null text.

    Words are lower-cased runs of letters and digits, and a chain may be cut short by the end of the text. In a text
    without any signature every word acts as an anchor, and a text without words is one signature unless it is empty.
    """

    def anchored(words: Column, content: Column) -> Column:
        def signature(place: Column, number: Column) -> Column:
            follows_anchor = place > coalesce(get(content, number - 1), lit(-1)) + 1
            chain = [
                get(words, get(content, number + link * spots.distance))
                for link in range(spots.chain)
            ]
            return when(follows_anchor, xxhash64(words[place - 1], *chain))

        return array_compact(transform(content, signature))

    def unanchored(words: Column) -> Column:
        chains = transform(
            words, lambda _, place: xxhash64(F.slice(words, place + 1, spots.chain + 1))
        )
        return when(
            (F.size(words) == 0) & (text != ""), array(xxhash64(text))
        ).otherwise(chains)

    def of_words(words: Column) -> Column:
        places = transform(
            words,
            lambda word, place: when(word.isin(sorted(spots.anchors)), -1).otherwise(
                place
            ),
        )
        found = let(array_remove(places, -1), lambda content: anchored(words, content))
        return let(
            found,
            lambda hashes: when(F.size(hashes) > 0, hashes).otherwise(
                unanchored(words)
            ),
        )

    words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return sort_array(array_distinct(let(words, of_words)))


def length_partition(size: Column, threshold: float) -> Column:
    """The partition of a set's length. Sets with a similarity of `threshold` are at most one partition apart."""
    # Partitions are a little wider than they have to be, so that rounding never separates such sets.
    return F.floor(log(greatest(size, lit(1))) / -math.log(0.999 * threshold))


def jaccard_similarity(left: Column, right: Column, floor: float = 0.1) -> Column:
    """The Jaccard similarity of two sets of signatures, or 0 if their length partitions prove it is below `floor`.

    Two empty sets have a likeness of 1.
    """
    apart = (
        F.abs(
            length_partition(F.size(left), floor)
            - length_partition(F.size(right), floor)
        )
        > 1
    )
    sizes = F.size(left) + F.size(right)
    jaccard = let(
        F.size(array_intersect(left, right)),
        lambda overlap: overlap / (sizes - overlap),
    )
    return when(sizes == 0, 1.0).when(apart, 0.0).otherwise(jaccard)


def format_fingerprint(hashes: Column) -> Column:
    """A set of signatures as a string: hexadecimal numbers, separated by spaces."""
    return array_join(transform(hashes, lambda value: F.hex(value)), " ")


def with_fingerprint(
    docs: DataFrame,
    text: str = "text",
    name: str = "signatures",
    spots: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Add the `signatures` of the column `text` as the column `name`, replacing one of that name.

    Equal texts have equal signatures. Null and empty texts have none, and very long ones are read in full. Null ids,
    repeated rows and other columns pass through unchanged, and an empty table gives an empty result.
    """
    return docs.withColumn(name, signatures(coalesce(text, lit("")), spots))


def match_fingerprints(
    docs: DataFrame,
    threshold: float = 0.8,
    spots: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Link the documents whose fingerprints have a likeness of `threshold` or more, missing no link.

    Returns for each row `doc_id`, `n_signatures` and `component_id`: the smallest id that it reaches through links,
    its own included. Null and empty texts are linked with nothing. Rows with null or repeated ids are linked by their
    own texts. Other columns are ignored, and an empty table gives an empty result.
    """
    least = exact_threshold(threshold)
    with scratch(docs.sparkSession) as store:
        signed = docs.select(
            "doc_id", *key_columns(), signatures(text_or_empty(), spots).alias("tokens")
        )
        members = store(
            signed.withColumns(
                {"set_id": xxhash64("tokens"), "size": F.size("tokens").cast("long")}
            )
        )
        sets = store(
            members.filter("size > 0")
            .select("set_id", "size", "tokens")
            .dropDuplicates(["set_id"])
        )

        def compare(requests: DataFrame) -> DataFrame:
            pairs = requests.filter("group_id != other_group").selectExpr(
                "group_id AS node", "other_group AS peer"
            )
            for end in ("node", "peer"):
                pairs = pairs.join(
                    sets.selectExpr(f"set_id AS {end}", f"tokens AS of_{end}"), end
                )
            return pairs.filter(
                jaccard_similarity(pairs.of_node, pairs.of_peer, threshold) >= threshold
            ).select("node", "peer")

        # Each set is a group of its own. It is indexed in its length partition and the next, where longer sets find it.
        postings = build_postings(
            store(build_prefixes(sets, least, store)).withColumn(
                "group_id", col("set_id")
            )
        )
        own = length_partition(col("size"), threshold)
        indexed = postings.withColumn("partition", explode(array(own, own + 1)))
        classes = find_similarity_components(
            indexed.withColumn("token", xxhash64("token", "partition")),
            least,
            compare,
            store,
        )
        linked = with_canonical_document(members.drop("tokens"), classes, store)
        return lasting(
            linked.selectExpr(
                "doc_id", "size AS n_signatures", "first.doc_id AS component_id"
            )
        )
