"""Question text cleaning as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The English stop-word list of the Snowball project (174 words), in its published order.
SNOWBALL_ENGLISH_STOPWORDS = """
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers herself
it its itself they them their theirs themselves what which who whom this that these those am is are was were be
been being have has had having do does did doing would should could ought i'm you're he's she's it's we're
they're i've you've we've they've i'd you'd he'd she'd we'd they'd i'll you'll he'll she'll we'll they'll isn't
aren't wasn't weren't hasn't haven't hadn't doesn't don't didn't won't wouldn't shan't shouldn't can't cannot
couldn't mustn't let's that's who's what's here's there's when's where's why's how's a an the and but if or
because as until while of at by for with about against between into through during before after above below to
from up down in out on off over under again further then once here there when where why how all any both each
few more most other some such no nor not only own same so than too very
""".split()

# ASCII punctuation characters: ! " # $ % & ' ( ) * + , - . / : ; < = > ? @ [ \ ] ^ _ ` { | } ~
_ASCII_PUNCT = r"[!-/:-@\[-`{-~]"


def clean_text(text: Column) -> Column:
    """Delete ASCII digits, then ASCII punctuation, then lower-case (``e-mail`` -> ``email``)."""
    no_digits = F.regexp_replace(text, "[0-9]", "")
    return F.lower(F.regexp_replace(no_digits, _ASCII_PUNCT, ""))


def tokens(text: Column, stopwords=SNOWBALL_ENGLISH_STOPWORDS) -> Column:
    """Cleaned text split on white space runs, stop words removed; empty for null or empty text.

    Filtering keeps repeats and text order (unlike ``array_except``); the
    membership test compiles to a hash-set lookup.
    """
    words = F.split(clean_text(F.coalesce(text, F.lit(""))), r"(?U)\s+")
    return F.filter(words, lambda w: (w != "") & ~w.isin(*stopwords))
