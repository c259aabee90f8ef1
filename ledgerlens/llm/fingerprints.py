"""Document fingerprints that tell how two versions differ: invertible Bloom lookup tables of paragraph digests.

A text is cut into lines and long lines into parts, finely at the start of the text. Each part's digest goes to three
cells of a table, where digests are joined by exclusive or. Subtracting two texts' tables leaves only the digests in which
they differ, and peeling cells that hold a single digest recovers them one by one. A longer text has more tables, and a table
from which its own digests can't be recovered is made larger. So any two fingerprints can be compared, without their texts.

Everything is built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters of a part, at most, by where in the text it starts: (before this character, length). Short texts need short parts to share any.
PARTS = ((16, 4), (64, 16), (256, 64))
#: The same from there on; below 256, as a digest holds the length of its part in 8 bits.
LONGEST = 250
#: Digests that a table holds on average, at most.
PER_TABLE = 4
#: Cells of a table, attempt by attempt; multiples of three, below 64.
SIZES = (18, 33, 60)
ROUNDS = 8
#: Documents that are brought into order in one task, about.
ORDERED = 5_000


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _right(value: Column, bits: int) -> Column:
    return F.shiftrightunsigned(value, bits)


def _checked(bare: Column) -> Column:
    """A digest with 16 check bits, made of its other bits, in the place left for them."""
    return bare.bitwiseOR(F.shiftleft(F.xxhash64(bare).bitwiseAND(F.lit(0xFFFF)), 8))


def digests(text: Column) -> Column:
    """Distinct digests of the parts that together make up a text: 40 bits of hash, 16 of check, 8 for the part's length."""
    early = [rf"(?<![\s\S]{{{before}}})[^\n]{{1,{length}}}" for before, length in PARTS]
    pattern = "|".join([*early, rf"[^\n]{{1,{LONGEST}}}", rf"\n{{1,{LONGEST}}}"])
    digest = lambda part: _checked(F.shiftleft(_right(F.xxhash64(part), 24), 24).bitwiseOR(F.length(part).cast("bigint")))
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), digest))


def _characters(keys: Column) -> Column:
    """How long the parts of some digests are together."""
    return F.aggregate(keys, F.lit(0).cast("bigint"), lambda total, key: total + key.bitwiseAND(F.lit(0xFF)))


def _placed(key: Column, size: Column) -> Column:
    """A digest with its three cells as bits, one in each third of a table of ``size`` cells."""
    third = (size / 3).cast("int")

    def bit(mixed: Column, k: int) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.pmod(F.shiftright(mixed, 18 * k), third) + k * third).cast("int"))

    cells = _let(F.xxhash64(key, size), lambda mixed: bit(mixed, 0).bitwiseOR(bit(mixed, 1)).bitwiseOR(bit(mixed, 2)))
    return F.struct(key.alias("key"), cells.alias("cells"), F.lit(1).alias("n"))


def _cell(number: Column, n: Column, key: Column) -> Column:
    return F.struct(number.alias("cell"), n.alias("n"), key.alias("key"))


def _with(cell: Column, items: Column, sign: int = 1) -> Column:
    """A cell after adding (or taking out) those digests that belong in it."""
    own = F.filter(items, lambda i: F.getbit(i["cells"], cell["cell"]) == 1)
    return F.aggregate(own, cell, lambda c, i: _cell(c["cell"], c["n"] + sign * i["n"], c["key"].bitwiseXOR(i["key"])))


def table(keys: Column, size: Column) -> Column:
    """The lookup table of some digests: of each cell how many it holds and their exclusive or."""
    empty = F.transform(F.sequence(F.lit(0), size - 1), lambda k: _cell(k, F.lit(0), F.lit(0).cast("bigint")))
    return _let(F.transform(keys, lambda k: _placed(k, size)), lambda items: F.transform(empty, lambda cell: _with(cell, items)))


def peeled(cells: Column, size: Column) -> Column:
    """The digests in a table, or in the difference of two; null if peeling gets stuck."""
    filled = lambda cells: F.filter(cells, lambda c: (c["n"] != 0) | (c["key"] != 0))

    def step(state: Column, _: Column) -> Column:
        bare = lambda key: key.bitwiseAND(F.lit(~0xFFFF00))
        single = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (_checked(bare(c["key"])) == c["key"]))
        found = F.array_distinct(F.transform(single, lambda c: _placed(c["key"], size).withField("n", c["n"])))
        return F.when(F.size(state["cells"]) == 0, state).otherwise(_let(found, lambda f: without(state, f)))

    def without(state: Column, found: Column) -> Column:
        rest = filled(F.transform(state["cells"], lambda cell: _with(cell, found, -1)))
        return F.struct(rest.alias("cells"), F.concat(state["keys"], F.transform(found, lambda f: f["key"])).alias("keys"))

    start = F.struct(filled(cells).alias("cells"), F.array().cast("array<bigint>").alias("keys"))
    end = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)
    return _let(end, lambda s: F.when(F.size(s["cells"]) == 0, s["keys"]))


def _subset(keys: Column, number: Column, of: Column) -> Column:
    """The digests whose hash lies in one of so many equal ranges."""
    return F.filter(keys, lambda key: F.shiftright(_right(key, 33) * of, 31) == number)


def sketch(keys: Column) -> Column:
    """The fingerprint of a text's digests: their parts' characters, and tables of the digests in equal ranges of the hash.

    The number of tables is a power of two, so that ranges of a long text lie within those of a short one.
    """
    depth = F.ceil(F.log2(F.greatest(F.lit(1.0), F.size(keys) / PER_TABLE)))
    coarse, fine = (F.pow(F.lit(2), half).cast("int") for half in (F.floor(depth / 2), F.ceil(depth / 2)))

    def sized(keys: Column) -> Column:
        def attempt(size: int) -> Column:
            whole = lambda cells: F.struct(F.lit(size).alias("size"), cells.alias("cells"))
            last = size == SIZES[-1]
            return _let(table(keys, F.lit(size)), lambda c: whole(c) if last else F.when(peeled(c, F.lit(size)).isNotNull(), whole(c)))

        return F.coalesce(*map(attempt, SIZES))

    def ranges(keys: Column, n: Column) -> Column:
        inner = lambda some, k: F.transform(F.sequence(F.lit(0), n["fine"] - 1), lambda j: sized(_subset(some, k * n["fine"] + j, n["coarse"] * n["fine"])))
        return F.flatten(F.transform(F.sequence(F.lit(0), n["coarse"] - 1), lambda k: _let(_subset(keys, k, n["coarse"]), lambda some: inner(some, k))))

    counts = F.struct(coarse.alias("coarse"), fine.alias("fine"))
    return F.struct(_characters(keys).alias("characters"), _let(counts, lambda n: ranges(keys, n)).alias("tables"))


def likeness(a: Column, b: Column) -> Column:
    """The share of characters in parts that two texts have in common, 0 to 1, from their sketches alone; 1 if both are empty.

    Tables over the same range are subtracted and peeled. Where that gets stuck, or one text has more tables than the
    other, both tables are peeled alone and what they held is compared.
    """
    tables = F.greatest(F.size(a["tables"]), F.size(b["tables"]))

    def at(of: Column, number: Column, n: Column) -> Column:
        return F.get(of["tables"], F.floor(number * F.size(of["tables"]) / n).cast("int"))

    def differing(x: Column, y: Column, number: Column, n: Column) -> Column:
        left = F.zip_with(x["cells"], y["cells"], lambda c, d: _cell(c["cell"], c["n"] - d["n"], c["key"].bitwiseXOR(d["key"])))
        alike = (F.size(a["tables"]) == F.size(b["tables"])) & (x["size"] == y["size"])
        held = [F.coalesce(_subset(peeled(t["cells"], t["size"]), number, n), F.array().cast("array<bigint>")) for t in (x, y)]
        apart = _let(F.struct(held[0].alias("x"), held[1].alias("y")), lambda h: _characters(F.concat(F.array_except(h["x"], h["y"]), F.array_except(h["y"], h["x"]))))
        return F.when(x == y, F.lit(0).cast("bigint")).otherwise(F.coalesce(F.when(alike, _characters(peeled(left, x["size"]))), apart))

    def total(n: Column) -> Column:
        pairs = F.transform(F.sequence(F.lit(0), n - 1), lambda k: F.struct(k.alias("k"), at(a, k, n).alias("x"), at(b, k, n).alias("y")))
        return F.aggregate(pairs, F.lit(0).cast("bigint"), lambda sum_, p: sum_ + differing(p["x"], p["y"], p["k"], n))

    both = a["characters"] + b["characters"]
    return _let(_let(tables, total), lambda d: F.when(both == 0, 1.0).otherwise((both - d) / (both + d)))


def written(of: Column) -> Column:
    """A sketch as text: its characters, then its tables; of each cell the count and the exclusive or, nothing if it is empty."""
    cell = lambda c: F.when((c["n"] == 0) & (c["key"] == 0), "").otherwise(F.concat_ws(":", c["n"], c["key"]))
    return F.concat_ws(" ", of["characters"], F.array_join(F.transform(of["tables"], lambda t: F.array_join(F.transform(t["cells"], cell), ",")), " "))


def read(fingerprint: Column) -> Column:
    """The sketch that :func:`written` made a text of, to compare stored fingerprints by :func:`likeness`."""

    def cell(text: Column, number: Column) -> Column:
        part = lambda k, kind: F.coalesce(F.try_element_at(F.split(text, ":"), F.lit(k)).try_cast(kind), F.lit(0).cast(kind))
        return _cell(number, part(1, "int"), part(2, "bigint"))

    tables = F.transform(F.slice(F.split(fingerprint, " "), 2, F.length(fingerprint)), lambda t: F.transform(F.split(t, ","), cell))
    sized = F.transform(tables, lambda cells: F.struct(F.size(cells).alias("size"), cells.alias("cells")))
    return F.struct(F.split(fingerprint, " ")[0].cast("bigint").alias("characters"), sized.alias("tables"))


def _block_of(doc_id: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are at most ``doc_id``, by halving."""
    values = F.lit(bounds).cast("array<bigint>")

    def step(at: Column, width: Column) -> Column:
        return F.when(at + width > len(bounds), at).when(F.get(values, at + width - 1) <= doc_id, at + width).otherwise(at)

    widths = [1 << k for k in range(len(bounds).bit_length() - 1, -1, -1)] if bounds else []
    return F.aggregate(F.lit(widths).cast("array<int>"), F.lit(0), step) if widths else F.lit(0)


def with_next(documents: DataFrame, columns: list[str], made: dict[str, Column]) -> DataFrame:
    """Each row with ``next_`` columns from the row of the next higher ``doc_id``; after the last comes the first.

    Rows are cut into blocks of neighbouring ids; the first row of a block also goes to the
    block before it, so no task sees more than a block.

    :param made: columns to add, with their ``next_`` columns. They are computed once for each row, after rows were brought into order, so they aren't shuffled.
    """
    blocks = max(1, documents.count() // ORDERED)
    shares = [k / blocks for k in range(1, blocks)]
    bounds = sorted(set(documents.agg(F.percentile_approx("doc_id", shares, 100 * blocks)).first()[0] or [])) if shares else []
    block = _block_of(F.col("doc_id"), bounds)
    firsts = sorted(documents.select(block.alias("block"), "doc_id").groupBy("block").agg(F.min("doc_id")).filter("block is not null").collect())
    before = {first: firsts[k - 1][0] for k, (_, first) in enumerate(firsts)}  # one entry per block
    lent = F.lit(list(before)).cast("array<bigint>")
    place = F.array_position(lent, F.col("doc_id"))
    goes_to = F.get(F.lit(list(before.values())).cast("array<int>"), (place - 1).cast("int"))
    copies = F.when(place > 0, F.array(F.struct(block.alias("block"), F.lit(False).alias("lent")), F.struct(goes_to.alias("block"), F.lit(True).alias("lent"))))
    copies = copies.otherwise(F.array(F.struct(block.alias("block"), F.lit(False).alias("lent"))))
    order = Window.partitionBy("block").orderBy("lent", "doc_id")
    following = documents.select("*", F.inline(copies))
    for names in (columns, made):
        following = following.withColumns({c: made[c] for c in names if c in made})
        following = following.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in names])
    return following.filter("not lent").drop("block", "lent")


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version of it, and how alike they are.

    The edit replaces the last quarter of a text's characters by as many from the start of the
    next document by id, or by all it has; after the last document comes the first.

    :param documents: ``doc_id`` (unique, not null) and ``text``; a null text is empty. Other columns are left out,
        and an empty table gives an empty result.
    :return: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
        and ``near_next``, the likeness of the fingerprint to that of the edited text and of the next document.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = with_next(texts, ["text"], {"own": _let(digests(F.col("text")), sketch)})
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next_text", F.lit(1), quarter))
    sketches = texts.select(
        "doc_id",
        n.cast("bigint").alias("n_chars"),
        F.sha2(edited.cast("binary"), 256).alias("edited_sha256"),
        "own",
        "next_own",
        _let(digests(edited), sketch).alias("edited"),
    )
    return sketches.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        written(F.col("own")).alias("fingerprint"),
        written(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next"),
    )
