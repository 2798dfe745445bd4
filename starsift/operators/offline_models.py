"""Offline models for dry runs and rough baseline labels."""

import json
import re
import sys
from dataclasses import dataclass

from pyspark import cloudpickle

from starsift.operators.inference import ModelRequest

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keyword prefixes for each category, in several languages.
_KEYWORDS = {
    "customer_support": "support help agent ticket phone chat hotline soporte サポート",
    "pricing": "price pricing cost expensive discount preis prix tarif precio 料金",
    "ease_of_use": "interface interfaz menu navigation intuitive layout oberfläche 画面",
    "integrations": "integra intégra plugin connect api import sync schnittstelle 連携",
    "reliability": "outage uptime crash stabil reliab backup server ausfall panne 障害",
    "onboarding": "onboarding setup tutorial training welcome einrichtung 導入",
    "features": "feature export report template funktion fonction función 機能",
    "billing": "invoice billing refund charge payment renewal rechnung factur 請求",
    "performance": "speed slow loading latency geschwindigkeit vitesse velocidad 速度",
}
_PATTERNS = {
    category: re.compile(f"(?<![a-z])(?:{stems.replace(' ', '|')})", re.IGNORECASE)
    for category, stems in _KEYWORDS.items()
}
_INSIGHT_TEMPLATES = {
    "negative": "Find out what went wrong with {} and tell the customer.",
    "neutral": "Ask the customer what would improve {}.",
    "positive": "Use the praise for {} in marketing.",
}
_SENTENCE_BREAK = re.compile(r"(?<=[.!?])\s+|(?<=[。！？\n])")


@dataclass(frozen=True)
class StarRatingModel:
    """Stub model for dry runs that infers sentiment from the star rating.

    Simulates a real model's output limit by truncating the response when a batch has too much text.
    """

    max_characters: float = 3500

    def __call__(self, request: ModelRequest) -> str:
        response = _serialize_response(
            [self._label(review) for review in request.reviews]
        )
        if sum(len(review["text"]) for review in request.reviews) > self.max_characters:
            return response[: len(response) // 2]
        return response

    @staticmethod
    def _label(review: dict) -> dict:
        sentiment = _infer_sentiment(review)
        return {
            "sentiment": sentiment,
            "category": "other",
            "pain_point": review["text"] if sentiment == "negative" else None,
            "insight": None,
        }


def keyword_model(request: ModelRequest) -> str:
    """Derive all four labels from the star rating and keywords in the title and text.

    The category with the most keyword matches is selected. The pain point is the sentence with the
    most matches for that category.
    """
    return _serialize_response(
        [_label_by_keywords(review) for review in request.reviews]
    )


def _label_by_keywords(review: dict) -> dict:
    full_text = f"{review['title'] or ''} {review['text']}"
    hits = {
        category: len(pattern.findall(full_text))
        for category, pattern in _PATTERNS.items()
    }
    sentences = [part.strip() for part in _SENTENCE_BREAK.split(review["text"].strip())]
    category, subject, sentence = "other", "the purchase", sentences[0]
    if any(hits.values()):
        category = max(hits, key=hits.get)
        subject = category.replace("_", " ")
        sentence = max(
            sentences, key=lambda text: len(_PATTERNS[category].findall(text))
        )
    sentiment = _infer_sentiment(review)
    return {
        "sentiment": sentiment,
        "category": category,
        "pain_point": sentence if sentiment == "negative" else None,
        "insight": _INSIGHT_TEMPLATES[sentiment].format(subject),
    }


def _infer_sentiment(review: dict) -> str:
    rating = 3 if review["star_rating"] is None else review["star_rating"]
    return "positive" if rating > 3 else "negative" if rating < 3 else "neutral"


def _serialize_response(labels: list[dict]) -> str:
    # Escape backticks so that they aren't mistaken for Markdown code fences and stripped.
    return json.dumps(labels).replace("`", rf"\u{ord('`'):04x}")
