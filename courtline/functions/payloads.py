"""JSON payload codecs for game and bio documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.schemas import BIO_DOCUMENT, GAME_DOCUMENT, PARSED_TO_END

# Only what the JSON standard allows.
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Everything up to a number that stands outside quotes, then that number.
_BARE_NUMBER = (r'\G((?:[^"0-9-]++|"(?:[^"\\]++|(?s:\\.))*+")*+)'
                r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![0-9A-Za-z.+-])")

# A value that the parser would not give back as written: it has an exponent, a long or padded
# fraction, or is a negative zero.  Hardly any body holds one; the others need no quotes.
_REWRITTEN_NUMBER = (r'":\s*+(?=[-0-9])(?!(?:0|-?[1-9][0-9]*+|-?[0-9]{1,6}\.(?:0|[0-9]{0,2}[1-9]))[\s,}])')


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _decode(body: Column, document: T.StructType) -> Column:
    """The body as a struct, or null unless it is one whole JSON object.

    Numbers are put in quotes first where text fields would not keep them as
    written (``12.50``, ``1E3``).  The parser ignores what follows a value; a second
    element after the body is therefore read only if the body ends where it should.
    """
    quoted = F.when(body.rlike(_REWRITTEN_NUMBER), F.regexp_replace(body, _BARE_NUMBER, '$1"$2"')).otherwise(body)
    element = T.StructType([*document.fields, T.StructField(PARSED_TO_END, T.StringType())])
    read = F.from_json(F.concat(F.lit("["), quoted, F.lit(f',{{"{PARSED_TO_END}":"yes"}}]')), T.ArrayType(element), _STRICT)
    # As the element of an array, the parsed body is computed once for all uses.
    return F.get(F.transform(F.array(read), lambda r: F.when(
        (F.size(r) == 2) & (F.get(r, F.lit(1))[PARSED_TO_END] == "yes"), F.get(r, F.lit(0)))), F.lit(0))


def decode_game_document(body, document: T.StructType = GAME_DOCUMENT) -> Column:
    """Struct of TeamStats and PlayerStats with text leaves; null unless the body is one whole JSON object."""
    return _decode(_col(body), document)


def decode_bio_document(body) -> Column:
    """Struct holding the LeagueDashPlayerBioStats list with text leaves; null unless the body is one whole JSON object."""
    return _decode(_col(body), BIO_DOCUMENT)


def encode_payload(*cols) -> Column:
    """JSON object text of the given columns, writing null fields as JSON null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
