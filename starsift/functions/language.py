"""Rule-based language detection using Unicode scripts and function words. Requires no training."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exists,
    greatest,
    length,
    lit,
    regexp_replace,
    size,
    struct,
    when,
    zeroifnull,
)

from starsift.functions.evaluation import let
from starsift.functions.text import distinct_words, has_letter

# Language detection requires text longer than this many characters.
SHORT_TEXT_LENGTH = 20
UNDETERMINED = "und"

# Languages by script, most likely first. Script order matters because Japanese also uses Han.
_SCRIPTS = {
    r"[\p{IsHiragana}\p{IsKatakana}]": ["ja"],
    r"\p{IsHangul}": ["ko"],
    r"\p{IsHan}": ["zh", "ja"],
    r"\p{IsCyrillic}": ["ru", "uk", "bg", "sr", "mk", "be", "kk"],
    r"\p{IsGreek}": ["el"],
    r"\p{IsArabic}": ["ar", "fa", "ur"],
    r"\p{IsHebrew}": ["he"],
    r"\p{IsDevanagari}": ["hi", "mr", "ne"],
    r"\p{IsThai}": ["th"],
}
# Minimum match count when only one- or two-letter words match, since many languages share them.
_MIN_SHORT_WORD_MATCHES = 3
# Common function words for Latin-script languages. Ties resolve to the language listed first.
_FUNCTION_WORDS = {
    "en": "the and is was to of for with it we our us my not this that have has are very but in a",
    "de": "der die das und ist nicht ein eine mit wir uns unser unsere ich sehr für seit hat war",
    "fr": "le la les et est un une de des du nous notre je pas ne pour avec très depuis à mon l",
    "es": "el la los las y es un una de del que no con por para muy mi en lo nos desde nuestro",
    "it": "il la le gli e è un una di che non con per molto mi sono ho della ma",
    "pt": "o os as e é um uma de do da que não com para muito foi em meu",
    "nl": "de het een en is niet van met ik wij ons zeer voor maar heel zijn dat",
    "da": "og er det en ikke jeg vi med til på af meget har var som",
    "sv": "och är det en inte jag vi med till på av mycket har var som",
}


def is_language_detectable(text: Column) -> Column:
    """Check whether the text contains letters and is long enough for language detection."""
    return (length(text) > SHORT_TEXT_LENGTH) & has_letter(text)


def guess_language(text: Column, suggested: Column | None = None) -> Column:
    """Detect the language: ``und`` if none matches, null if the text is short or has no letters.

    The dominant script is detected first. The ``suggested`` model prediction is accepted only if
    that language uses the script, since a model can only predict languages it was trained on.
    """
    suggested = lit(None).cast("string") if suggested is None else suggested
    script_candidates = [
        when(
            text.rlike(script),
            when(suggested.isin(languages), suggested).otherwise(languages[0]),
        )
        for script, languages in _SCRIPTS.items()
    ]
    is_latin_language = ~suggested.isin(
        [code for languages in _SCRIPTS.values() for code in languages]
    )
    latin_candidate = coalesce(
        when(is_latin_language, suggested), _detect_by_function_words(text)
    )
    detected = when(_is_mostly_latin(text), latin_candidate).otherwise(
        coalesce(*script_candidates)
    )
    return when(is_language_detectable(text), coalesce(detected, lit(UNDETERMINED)))


def _is_mostly_latin(text: Column) -> Column:
    def count_letters_excluding(char_class: str) -> Column:
        return length(regexp_replace(text, rf"[\P{{L}}{char_class}]+", ""))

    return count_letters_excluding(r"\P{IsLatin}") > count_letters_excluding(
        r"\p{IsLatin}"
    )


def _detect_by_function_words(text: Column) -> Column:
    def find_best_match(words: Column) -> Column:
        scores = [
            struct(
                _count_function_word_matches(words, function_words.split()).alias(
                    "hits"
                ),
                lit(-rank).alias("preference"),
                lit(language).alias("language"),
            )
            for rank, (language, function_words) in enumerate(_FUNCTION_WORDS.items())
        ]
        return let(greatest(*scores), lambda best: when(best.hits > 0, best.language))

    return let(distinct_words(text), find_best_match)


def _count_function_word_matches(words: Column, function_words: list[str]) -> Column:
    def count_matches(matches: Column) -> Column:
        has_long_word = exists(matches, lambda word: length(word) > 2)
        return when(
            has_long_word | (size(matches) >= _MIN_SHORT_WORD_MATCHES), size(matches)
        )

    return zeroifnull(
        let(F.filter(words, lambda word: word.isin(function_words)), count_matches)
    )
