"""Removing lines that repeat an earlier line up to some edits.

A line first occurs in the document of the smallest id that has it, at the
place nearest its top.  Later occurrences go, unless the line holds no word:
blank lines part paragraphs.  So does a line that is near a line that first
occurs earlier: one insertion, deletion or replacement of a character is
allowed for every ``chars_per_edit`` characters of the shorter line, up to
``most_edits``.

Near lines are found by segments.  k edits leave at least one of k + 1
segments of the shorter line whole, and the longer line has it at nearly the
same place.  So each line is entered under its own segments, and looked up
under those of its substrings that could be a segment of a line which is as
long or a little shorter.  Neighbouring substrings mostly have the same first
piece in the order of their letters, so a segment goes by that piece, and few
entries are needed.

Lines with one segment are first compared with an early one of them, which
settles most variants of a line.  Near lines have met the same early one, so
those that aren't settled then meet the earlier lines that met it too, if the
letters and letter pairs of both allow so few edits.  Lines that meet are
compared by their edit distance.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.text import WORD, unused_names
from chirpflow.operators.evaluate import derive
from chirpflow.session import scratch_path, work_dir

#: Characters for each edit allowed.  Shorter lines only go if they repeat exactly.
CHARS_PER_EDIT = 20
#: Edits allowed however long a line is.
MOST_EDITS = 4
#: The comparison keeps 2k + 1 bits for k edits in a signed 64-bit number.
WIDEST_BAND = 30
#: Pieces of a segment that are compared for the first in order; each lacks some characters of it.
PIECES_OF_SEGMENT = 4
#: Blocks of 64 ids that may be broadcast to fetch the text of their lines.
BROADCAST_BLOCKS = 2_000_000


def bound(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def least_length(chars: Column, chars_per_edit: int, most_edits: int) -> Column:
    """The least length of those cut like a line of ``chars``, at most a quarter longer.

    Lengths of one class allow the same number of edits.
    """
    shift = lambda by: F.call_function("shiftleft", F.lit(1), by)
    quarter = chars - F.pmod(chars, shift(F.length(F.bin(chars)).cast("int") - 3))
    capped = chars_per_edit * most_edits
    return F.when(chars < capped, chars - F.pmod(chars, F.lit(chars_per_edit))).otherwise(F.greatest(F.lit(capped), quarter))


def edits_of(chars: Column, limits: tuple[int, int]) -> Column:
    """Edits allowed if the shorter line has ``chars`` characters."""
    chars_per_edit, most_edits = limits
    return F.least(F.lit(most_edits), F.floor(chars / chars_per_edit).cast("int"))


def segments(lines: DataFrame, columns: list[str], limits: tuple[int, int], probing: bool = False) -> DataFrame:
    """``columns`` of the ``lines`` under the first piece, in order, of each segment, hashed as ``key``.

    With ``probing``, under those of all substrings that may be a segment of a
    line as long or shorter.
    """
    chars_per_edit, most_edits = limits
    chars, least, edits, i, size = (F.col(name) for name in ("chars", "least", "edits", "i", "size"))
    # A near line that is shorter may be of another class; every class is chars_per_edit lengths wide or more.
    steps = range(0, most_edits + chars_per_edit, chars_per_edit) if probing else [0]
    lengths = F.array_distinct(F.array(*[least_length(chars - F.least(F.lit(n), edits_of(chars, limits)), *limits) for n in steps]))
    # The first whole segment with i others before it has i edits before it.
    back, ahead = (F.least(i, edits - i), i) if probing else (F.lit(0), F.lit(0))
    # Written out by place, since functions of array elements are slow here.
    places = range(most_edits + 1 if probing else 1)
    pieces = {f"piece_{at}": F.substring("codes", F.col("start") + at * 4, F.col("bytes")) for at in range(len(places) + PIECES_OF_SEGMENT - 1)}
    first = lambda place: F.least(*[F.when(F.col("pieces") > at, F.col(f"piece_{place + at}")) for at in range(PIECES_OF_SEGMENT)], F.col(f"piece_{place}"))
    keys = F.array(*[F.when(back + ahead >= place, F.xxhash64(first(place), least, i)) for place in places])
    return (
        # Four bytes a character, so that pieces are found without counting characters.
        lines.withColumns({"chars": F.length("line"), "codes": F.encode("line", "UTF-32")})
        .select(*columns, "codes", F.explode(lengths).alias("least")).filter(least >= chars_per_edit)
        .withColumn("edits", edits_of(least, limits)).withColumn("size", F.floor(least / (edits + 1)).cast("int"))
        .withColumn("pieces", F.least(F.lit(PIECES_OF_SEGMENT), F.floor(size / 4).cast("int") + 1))
        .withColumn("bytes", (size - F.col("pieces") + 1) * 4)
        .select("*", F.explode(F.sequence(F.lit(0), edits)).alias("i"))
        .withColumn("start", (i * size - back) * 4 + 1).withColumns(pieces)
        .select(*columns, F.explode(F.array_distinct(keys)).alias("key")).filter("key is not null")
    )


#: Letter pairs that one edit takes away or adds, at most.
PAIRS_PER_EDIT = 4
#: Columns of 64 bits each that tell which letter pairs a line has.
ODD = ["odd_0", "odd_1", "odd_2", "odd_3"]


def letter_pairs(line: Column) -> Column:
    """256 bits, as the numbers ``ODD``: is the count of the letter pairs that belong to a bit odd?"""
    def bits(hashes: Column) -> Column:
        one = F.lit(1).cast("long")
        flip = lambda known, h: known.bitwiseXOR(F.call_function("shiftleft", one, h))
        part = lambda n: F.filter(hashes, lambda h: F.shiftright(h, 6).bitwiseAND(F.lit(3)) == n)
        return F.struct(*[F.aggregate(part(n), F.lit(0).cast("long"), flip).alias(name) for n, name in enumerate(ODD)])

    of = lambda codes: F.transform(F.sequence(F.lit(1), F.octet_length(codes) - 7, F.lit(4)), lambda at: F.hash(F.substring(codes, at, F.lit(8))))
    return bound(bound(F.encode(line, "UTF-32"), of), bits)


#: Columns of 64 bits each that tell how often a line has which letters.
LETTERS = ["letters_0", "letters_1"]
#: Counts from 0 to 7, and 8 as 0 again, so that neighbours differ in one bit.
COUNTS = [0b0000, 0b0001, 0b0011, 0b0111, 0b1111, 0b1110, 0b1100, 0b1000]


def letter_counts(line: Column) -> Column:
    """128 bits, as the numbers ``LETTERS``: four for the count of each letter, of which one more or less flips one."""
    def bits(letter: Column) -> Column:
        count = F.length(line) - F.length(F.replace(line, letter, F.lit("")))
        code = F.get(F.array(*[F.lit(bits).cast("long") for bits in COUNTS]), F.pmod(count, F.lit(8)))
        place = F.ascii(letter).bitwiseAND(F.lit(31))
        return F.struct(F.shiftright(place, 4).alias("part"), F.call_function("shiftleft", code, place.bitwiseAND(F.lit(15)) * 4).alias("bits"))

    none = F.struct(*[F.lit(0).cast("long").alias(name) for name in LETTERS])
    flip = lambda known, x: F.struct(*[
        known[name].bitwiseXOR(F.when(x["part"] == n, x["bits"]).otherwise(F.lit(0).cast("long"))).alias(name)
        for n, name in enumerate(LETTERS)
    ])
    return F.aggregate(F.transform(F.array_distinct(F.split(line, "")), bits), none, flip)


#: Characters of two lines that are compared at once to find where they differ.
STRIDE = 16


def differing_parts(longer: Column, shorter: Column) -> Column:
    """``longer`` and ``shorter`` without most of what both begin and end with.

    Their edit distance stays the same.
    """
    def equal_ends(x: Column, y: Column, chars: Column, from_end: bool) -> Column:
        """Characters in the equal strides at one end of two texts, as UTF-32, of ``chars`` or more."""
        size = STRIDE * 4
        start = (lambda z, i: F.octet_length(z) - (i + 1) * size + 1) if from_end else (lambda z, i: i * size + 1)
        same = lambda i: F.substring(x, start(x, i), F.lit(size)) == F.substring(y, start(y, i), F.lit(size))
        strides = F.floor(chars / STRIDE).cast("int")
        differs = F.array_position(F.transform(F.slice(F.sequence(F.lit(0), strides), F.lit(1), strides), same), False)
        return F.when(differs > 0, differs.cast("int") - 1).otherwise(strides) * STRIDE

    def rest(x: Column) -> Column:
        both = lambda start, end: F.struct(*[
            F.substring(text, start + 1, F.length(text) - start - end).alias(name)
            for text, name in ((longer, "longer"), (shorter, "shorter"))
        ])
        n = F.length(shorter)
        ends = lambda start: bound(equal_ends(x["a"], x["b"], n - start, True), lambda end: both(start, end))
        return bound(equal_ends(x["a"], x["b"], n, False), ends)

    return bound(F.struct(F.encode(longer, "UTF-32").alias("a"), F.encode(shorter, "UTF-32").alias("b")), rest)


def edit_distance(longer: Column, shorter: Column, most: Column) -> Column:
    """Edits between two texts if they are ``most`` or fewer, else any number above ``most``.

    Works through the shorter text by character.  For the 2 ``most`` + 1 places
    of the longer text around it, one bit each says whether the distance grows
    or falls from the place before; a few operations on whole numbers update all.
    The texts differ in length by ``most`` or less.
    """
    one = F.lit(1).cast("long")
    edge = F.array_repeat(F.lit(""), most)
    top = F.call_function("shiftleft", one, most * 2)
    given = F.struct(
        F.concat(edge, F.reverse(F.split(longer, "")), edge).alias("around"),
        F.split(shorter, "").alias("letters"),
        F.length(longer).alias("length"),
        (F.length(longer) - F.length(shorter)).alias("ahead"),
        F.sequence(F.lit(0), most * 2).alias("places"),
        most.alias("most"),
        top.alias("top"),
        ((top - 1) * 2 + 1).alias("full"),
        (F.call_function("shiftleft", one, most + 1) - 1).alias("below"),
    )

    def distance(x: Column) -> Column:
        top, full = x["top"], x["full"]

        def equal(i: Column) -> Column:
            """A bit for each place around letter ``i``: does it hold the same one?"""
            at = lambda letter, place: (F.get(x["around"], x["length"] - i - 1 + place) == letter).cast("long")
            same = lambda letter: F.aggregate(x["places"], F.lit(0).cast("long"), lambda bits, place: bits * 2 + at(letter, place))
            return bound(F.get(x["letters"], i), same)

        def step(state: Column, same: Column) -> Column:
            up = F.shiftrightunsigned(state["up"], 1).bitwiseOR(top)
            down = F.shiftrightunsigned(state["down"], 1)
            level = (same.bitwiseAND(up) + up).bitwiseXOR(up).bitwiseOR(same).bitwiseOR(down).bitwiseAND(full)

            def after(level: Column) -> Column:
                right = (down.bitwiseOR(full - level.bitwiseOR(up)) * 2 + 1).bitwiseAND(full)
                left = (level.bitwiseAND(up) * 2).bitwiseAND(full)
                on_diagonal = F.call_function("shiftright", level, x["most"] + x["ahead"]).bitwiseAND(one)
                return F.struct(
                    left.bitwiseOR(full - level.bitwiseOR(right)).alias("up"),
                    right.bitwiseAND(level).alias("down"),
                    (state["edits"] + 1 - on_diagonal).alias("edits"),
                )

            return bound(level, after)

        # The distance never falls on the way, so that the rest can be left out once it is too great.
        unless_over = lambda state, i: F.when(
            state["edits"] > x["most"], state
        ).otherwise(bound(equal(i), lambda same: step(state, same)))
        start = F.struct(
            (full - x["below"]).alias("up"), F.lit(0).cast("long").alias("down"), x["ahead"].cast("long").alias("edits")
        )
        return F.aggregate(F.transform(x["letters"], lambda letter, i: i), start, unless_over, lambda state: state["edits"])

    return bound(given, distance)


#: Pieces of a line that are looked for in another before the two are compared by character.
PIECES = 20


def whole_pieces(longer: Column, shorter: Column, most: Column) -> Column:
    """Pieces of the shorter text that the longer one has within ``most`` characters of their place.

    An edit breaks one piece at most.
    """
    def whole(i: Column, size: Column) -> Column:
        around = F.substring(longer, F.greatest(i * size + 1 - most, F.lit(1)), size + most * 2)
        return F.position(F.substring(shorter, i * size + 1, size), around) > 0

    count = lambda size: F.size(F.filter(F.sequence(F.lit(0), F.lit(PIECES - 1)), lambda i: whole(i, size)))
    return bound(F.floor(F.length(shorter) / PIECES).cast("int"), count)


def near_pairs(pairs: DataFrame, texts: DataFrame, limits: tuple[int, int]) -> DataFrame:
    """``id`` of the later lines of those ``pairs`` (``earlier, later``) that are near; ``texts`` has ``id`` and ``line``."""
    # Pairs are few bytes but much work, so they aren't put together in a few tasks.
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = pairs.join(texts.toDF("earlier", "x"), "earlier").repartition(tasks, "later").join(texts.toDF("later", "y"), "later")
    x_longer, (chars_per_edit, most_edits) = F.length("x") > F.length("y"), limits
    pairs = derive(pairs, ["later"], {
        "longer": F.when(x_longer, F.col("x")).otherwise(F.col("y")),
        "shorter": F.when(x_longer, F.col("y")).otherwise(F.col("x")),
    })
    longer, shorter, most = (F.col(name) for name in ("longer", "shorter", "most"))
    pairs = (
        pairs.withColumn("most", F.least(F.lit(most_edits), F.floor(F.length(shorter) / chars_per_edit).cast("int")))
        .filter(F.length(longer) - F.length(shorter) <= most)
        .filter(whole_pieces(longer, shorter, most) >= PIECES - most)
    )
    pairs = derive(pairs, ["later", "most"], {"rest": differing_parts(longer, shorter)})
    near = pairs.filter(edit_distance(F.col("rest.longer"), F.col("rest.shorter"), most) <= most)
    return near.select(F.col("later").alias("id")).distinct().checkpoint()


def near_lines(pairs: DataFrame, lines: DataFrame, limits: tuple[int, int]) -> DataFrame:
    """``id`` of the later line of each of the ``pairs`` (``earlier, later``) that are near."""
    ids = pairs.select("earlier").union(pairs.select("later"))
    return near_pairs(pairs, with_ids(lines, ids.toDF("id")).select("id", "line"), limits)


def wanted_ids(ids: DataFrame) -> tuple[DataFrame, bool]:
    """``(block, wanted)``, a bit for each ``id`` in its block of 64, and whether that is little enough to broadcast."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place_in_block(F.col("id")))
    blocks = ids.groupBy(F.shiftright("id", 6).alias("block")).agg(F.bit_or(bit).alias("wanted")).checkpoint()
    few = blocks.count() <= BROADCAST_BLOCKS
    return F.broadcast(blocks) if few else blocks, few


def place_in_block(id: Column) -> Column:
    return id.bitwiseAND(F.lit(63)).cast("int")


def with_ids(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``lines`` whose ``id`` is in ``ids``, mostly without moving any text.

    Ids are dense, so that one number tells which of 64 neighbours are wanted.
    Too many ids for a broadcast move the text once: what is found is written.
    """
    blocks, few = wanted_ids(ids)
    found = lines.join(blocks, F.shiftright("id", 6) == F.col("block"))
    found = found.filter(F.getbit("wanted", place_in_block(F.col("id"))) == 1).select(*lines.columns)
    return found if few else written(found, "found-lines")


def written(lines: DataFrame, name: str) -> DataFrame:
    """The same rows, read from a new folder."""
    path = scratch_path(lines.sparkSession, name)
    lines.write.option("compression", "zstd").parquet(path)
    return lines.sparkSession.read.parquet(path)


def may_be_near(limits: tuple[int, int]) -> Column:
    """Do the lengths, letters and letter pairs of lines ``a`` and ``b`` allow that they are near?"""
    a, b, edits = F.col("a"), F.col("b"), edits_of(F.least("a.chars", "b.chars"), limits)
    differ = lambda names: sum((F.bit_count(a[bits].bitwiseXOR(b[bits])) for bits in names), F.lit(0))
    # A replaced letter is one less and one more, but a difference in length takes edits that only add or only delete.
    longer = F.abs(b["chars"] - a["chars"])
    return (longer <= edits) & (differ(LETTERS) <= edits * 2 - longer) & (differ(ODD) <= edits * PAIRS_PER_EDIT - longer)


def later_near_lines(lines: DataFrame, chars_per_edit: int, most_edits: int) -> DataFrame:
    """``id`` of the ``lines`` (``id, doc, place, line``) near one of a smaller place."""
    if not 0 < most_edits <= WIDEST_BAND:
        raise ValueError(f"most_edits must be from 1 to {WIDEST_BAND}")
    limits = (chars_per_edit, most_edits)
    lines = lines.filter(F.length("line") >= chars_per_edit)
    # Any line of a segment would do; an early one settles more.
    first = segments(lines, ["id", "doc"], limits).groupBy("key").agg(F.min_by("id", "doc").alias("first"))
    met = first.join(segments(lines, ["id"], limits, probing=True), "key").filter("first != id")
    met = met.select("first", "id").distinct().checkpoint()

    about = with_ids(lines, met.select("id").union(met.select("first")))
    about = derive(about, ["id", "place", "line"], {"odd": letter_pairs(F.col("line")), "letters": letter_counts(F.col("line"))})
    about = about.select("id", F.struct("id", "place", F.length("line").alias("chars"), "odd.*", "letters.*").alias("b")).checkpoint()
    members = met.join(about, "id")
    a, b = F.col("a"), F.col("b")
    in_order = a["place"] < b["place"]
    firsts = members.join(about.toDF("first", "a"), "first").filter(may_be_near(limits)).select(
        F.when(in_order, a["id"]).otherwise(b["id"]).alias("earlier"),
        F.when(in_order, b["id"]).otherwise(a["id"]).alias("later"),
    )
    settled = near_lines(firsts.checkpoint(), lines, limits)

    # Both lines of a near pair have met the first line of the segment that they share.
    unsettled = members.join(settled, "id", "left_anti").select("first", "b")
    earlier = members.select(F.col("first").alias("met"), F.col("b").alias("a"))
    others = unsettled.join(earlier, (F.col("first") == F.col("met")) & in_order & may_be_near(limits))
    others = others.select(a["id"].alias("earlier"), b["id"].alias("later")).distinct()
    return settled.union(near_lines(others.checkpoint(), lines, limits)).distinct()


def lines_of(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


#: A place is one number: the document's id, a part that tells texts of one id apart, and the line's number.
PART = 1 << 31


def text_number(text: Column) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(PART))


def has_word(line: Column) -> Column:
    return line.rlike(WORD[:-1])


def first_lines(docs: DataFrame, chars_per_edit: int = CHARS_PER_EDIT, most_edits: int = MOST_EDITS) -> DataFrame:
    """``(doc_id, text_number, stay)``: sorted numbers of the lines with words that stay in each document.

    ``docs`` has ``doc_id``, an integer, and ``text``.  Documents that keep no
    such line have no row.  Rows that repeat an id with another text are
    documents of their own.
    """
    work_dir(docs.sparkSession)
    with_words = F.filter(
        F.transform(lines_of("text"), lambda line, i: F.struct(line.alias("line"), i.alias("at"))),
        lambda x: has_word(x["line"]),
    )
    lines = (
        docs.filter("doc_id is not null")
        .select(F.col("doc_id").alias("doc"), text_number(F.col("text")).alias("number"), F.inline(with_words))
        .withColumn("id", F.monotonically_increasing_id())
    )
    document = F.col("doc").cast("decimal(19,0)") * F.lit(Decimal(PART)) * F.lit(Decimal(PART))
    place = (document + F.col("number") * PART + F.col("at")).cast("decimal(38,0)")
    lines = written(lines, "lines").withColumn("place", place)
    # Equal lines meet by 128 bits of a hash, so that no text is moved.
    same = F.unhex(F.left(F.sha2("line", 256), F.lit(32)))
    lines = with_ids(lines, lines.groupBy(same.alias("same")).agg(F.min_by("id", "place").alias("id")).select("id"))
    return (
        lines.join(later_near_lines(lines, chars_per_edit, most_edits), "id", "left_anti")
        .select(F.col("doc").alias("doc_id"), F.col("number").alias("text_number"), "at")
        .groupBy("doc_id", "text_number").agg(F.sort_array(F.collect_list("at")).alias("stay"))
    )


def with_kept_lines(docs: DataFrame, doc_id: str, text: str, kept: str, extra: dict[str, Column], limits: dict) -> DataFrame:
    """``docs`` with the numbers, from 0, of the lines that stay, as ``kept``."""
    stay, key, number, own_number, blank = unused_names(docs, "stay", "stay_id", "text_number", "own_number", "blank")
    slim = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = first_lines(slim, **limits).toDF(key, number, stay)
    always = F.filter(
        F.transform(lines_of(text), lambda line, i: F.when(~has_word(line) | F.col(doc_id).isNull(), i)),
        lambda i: i.isNotNull(),
    )
    return (
        docs.withColumns({blank: always, own_number: text_number(F.col(text))}).withColumns(extra)
        .join(found, (F.col(doc_id) == F.col(key)) & (F.col(own_number) == F.col(number)), "left")
        .withColumn(kept, F.sort_array(F.concat(blank, F.coalesce(stay, F.array().cast("array<int>")))))
        .drop(stay, key, number, own_number, blank)
    )


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **limits: int) -> DataFrame:
    """``(doc_id, n_lines, n_removed, kept_lines)`` of every document.

    ``kept_lines`` numbers the lines that stay from 0.  A null text is one
    empty line.  Lines without a word stay, and so do all lines of documents
    without an id.  Rows that repeat an id and its text are taken for one
    document.  ``limits`` are ``chars_per_edit`` and ``most_edits``.
    """
    n_lines = F.size(lines_of("text"))
    slim = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kept = with_kept_lines(slim, "doc_id", "text", "kept_lines", {"n_lines": n_lines}, limits)
    return kept.select("doc_id", "n_lines", (F.col("n_lines") - F.size("kept_lines")).alias("n_removed"), "kept_lines")


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **limits: int) -> DataFrame:
    """``docs`` with only the lines that stay in ``text``; every row is kept."""
    kept, lines, key, number, block, wanted = unused_names(docs, "kept", "lines", "changed_id", "changed_text", "block", "wanted")
    own_id = F.col(doc_id).cast("long")
    slim = docs.select(own_id.alias("id"), F.col(text).alias("text"))
    extra = {"number": text_number(F.col("text")), "n_lines": F.size(lines_of("text"))}
    changed = with_kept_lines(slim, "id", "text", "kept", extra, limits).filter(F.size("kept") < F.col("n_lines"))
    changed = changed.select("id", "number", "kept").dropDuplicates(["id", "number"]).checkpoint()

    # Only texts that lose a line move to meet the numbers of those that stay.
    blocks, few = wanted_ids(changed.select("id"))
    marked = docs.join(blocks.toDF(block, wanted), F.shiftright(own_id, 6) == F.col(block), "left") if few else docs
    loses = F.coalesce(F.getbit(wanted, place_in_block(own_id)) == 1, F.lit(False)) if few else F.lit(True)
    same_text = (own_id == F.col(key)) & (text_number(F.col(text)) == F.col(number))
    found = marked.filter(loses).join(changed.toDF(key, number, kept), same_text, "left")
    found = derive(found, [*docs.columns, kept], {lines: lines_of(text)})
    left = F.array_join(F.transform(kept, lambda i: F.get(F.col(lines), i)), "\n")
    found = found.withColumn(text, F.when(F.col(kept).isNull(), F.col(text)).otherwise(left)).select(*docs.columns)
    return marked.filter(~loses).select(*docs.columns).union(found)
