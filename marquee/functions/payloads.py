"""Schemas and parsers for landed JSON payloads.

Bodies are parsed with ``from_json`` against a declared schema: fields the
jobs need are typed, absent fields come back NULL, and fields that drift
between responses do not change the columns. ``json_object_keys`` tells a JSON
object apart from other JSON, truncated text and empty bodies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import col

# The 24 text fields of a ratings answer, in the order the provider sends them.
RATINGS_TEXT_FIELDS = [
    "Title", "Year", "Rated", "Released", "Runtime", "Genre", "Director", "Writer",
    "Actors", "Plot", "Language", "Country", "Awards", "Poster", "Metascore",
    "imdbRating", "imdbVotes", "imdbID", "Type", "DVD", "BoxOffice", "Production",
    "Website", "Response",
]

RATING_PAIR = T.StructType([
    T.StructField("Source", T.StringType()),
    T.StructField("Value", T.StringType()),
])

RATINGS_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in RATINGS_TEXT_FIELDS]
    + [T.StructField("Ratings", T.ArrayType(RATING_PAIR))]
)

# Rating sources pivoted into columns unless a job names others.
DEFAULT_RATING_SOURCES = ["Critic Circle", "Audience Meter", "Review Index", "Film Ledger"]

SEARCH_HIT = T.StructType([
    T.StructField("trackName", T.StringType()),
    T.StructField("trackId", T.LongType()),
    T.StructField("artistName", T.StringType()),
    T.StructField("trackPrice", T.DoubleType()),
    T.StructField("releaseDate", T.StringType()),
])

SEARCH_SCHEMA = T.StructType([
    T.StructField("resultCount", T.LongType()),
    T.StructField("results", T.ArrayType(SEARCH_HIT)),
])

GENRE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

# Any non-null id makes a catalogue payload usable, so it is read as text.
CATALOG_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("imdb_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("original_title", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("runtime", T.LongType()),
    T.StructField("budget", T.LongType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.LongType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("belongs_to_collection", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
    ])),
    T.StructField("genres", T.ArrayType(GENRE)),
])

# One line of a catalogue id export.
EXPORT_SCHEMA = T.StructType([
    T.StructField("adult", T.BooleanType()),
    T.StructField("id", T.LongType()),
    T.StructField("original_title", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("video", T.BooleanType()),
])


def _in_array(text: Column) -> Column:
    """The text as the first of two elements of a JSON array; it isn't when anything else stands around the value."""
    return F.concat(F.lit("["), text, F.lit(",{}]"))


def is_json_object(body: str | Column) -> Column:
    """True when the text is one JSON object; false for arrays, scalars, bad or empty text."""
    b = col(body)
    alone = F.json_array_length(_in_array(b)) == 2
    return F.coalesce(F.json_object_keys(b).isNotNull() & alone, F.lit(False))


def parse_array(text: str | Column, element: T.StructType) -> Column:
    """Parse JSON text into an array of ``element``; text that is not one JSON array gives NULL."""
    t = col(text)
    alone = F.json_array_length(t).isNotNull() & (F.json_array_length(_in_array(t)) == 2)
    return F.when(alone, F.from_json(t, T.ArrayType(element)))


def parse(body: str | Column, schema: T.StructType) -> Column:
    """Parse JSON text into a struct of ``schema``; text that is not a JSON object gives NULL.

    A malformed element in an array of objects becomes a struct of NULLs and the
    others stay. Text is parsed once; only text whose array of objects is missing or
    malformed is parsed again, element by element.
    """
    b = col(body)
    inner = {f.name: f.dataType.elementType for f in schema.fields
             if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StructType)}
    # The filter binds the parsed array to a variable, so it is not parsed again for its parts.
    whole = F.filter(F.array(F.from_json(_in_array(b), T.ArrayType(schema))), lambda a: F.size(a) == 2)
    if not inner:
        return F.get(F.get(whole, F.lit(0)), F.lit(0))

    def again(name: str) -> Column:
        texts = F.from_json(b, T.StructType([T.StructField(name, T.ArrayType(T.StringType()))]))[name]
        return F.transform(texts, lambda x: F.from_json(x, inner[name]))

    def mended(a: Column) -> Column:
        r = F.get(a, F.lit(0))
        return F.when(r.isNotNull(), F.struct(*[
            (F.coalesce(r[f.name], again(f.name)) if f.name in inner else r[f.name]).alias(f.name) for f in schema.fields]))

    return F.get(F.transform(whole, mended), F.lit(0))


def records(text: str | Column, schema: T.StructType, *needed: str) -> Column:
    """A generator: ``parse`` of the text as one row, or no row when it or a ``needed`` field is NULL.

    A filter after a plain ``parse`` would be moved before it and parse the text again.
    """
    def whole(r: Column) -> Column:
        test = r.isNotNull()
        for field in needed:
            test = test & r[field].isNotNull()
        return test

    return F.explode(F.filter(F.array(parse(text, schema)), whole))
