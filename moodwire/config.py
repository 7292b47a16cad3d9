"""Default word lists and scorer constants.

Every list here is a default: the operators take them as parameters, so a
deployment tracking other topics or languages passes its own.
"""

from __future__ import annotations

# Languages a status must be written in to be tracked.
DEFAULT_LANGUAGES: tuple[str, ...] = ("en",)

# Words whose (case-insensitive) presence makes a status worth tracking; the
# first one is also the anchor a status must mention before topics are matched.
DEFAULT_TRACK: tuple[str, ...] = ("trump",)

# The 16 tracked topic phrases, in alphabetical order. They are matched as
# case-insensitive substrings, so overlapping phrases ("muslim", "muslimban")
# both match one text.
TOPIC_PHRASES: tuple[str, ...] = (
    "executive order", "executiveorder", "immigration", "latino",
    "makeamericagreatagain", "muslim", "muslim ban", "muslimban",
    "nobannowallnoraids", "refugee", "terror ban", "terrorban",
    "travel ban", "travelban", "winning for america", "winningforamerica",
)

# Repost and reply markers removed as whole tokens before scoring and terms.
MARKERS: tuple[str, ...] = ("re", "rt")

# The 153 English stop words dropped from extracted terms (the classic NLTK
# English list of 2017), in alphabetical order.
STOP_WORDS: tuple[str, ...] = tuple("""
a about above after again against ain all am an and any are aren as at be because been before being
below between both but by can couldn d did didn do does doesn doing don down during each few for
from further had hadn has hasn have haven having he her here hers herself him himself his how i if
in into is isn it its itself just ll m ma me mightn more most mustn my myself needn no nor not now o
of off on once only or other our ours ourselves out over own re s same shan she should shouldn so
some such t than that the their theirs them themselves then there these they this those through to
too under until up ve very was wasn we were weren what when where which while who whom why will with
won wouldn y you your yours yourself yourselves
""".split())

# Sentiment labels in their stored spelling, and the tie order: a tie between
# the largest proportions goes to the earlier label.
LABELS: tuple[str, ...] = ("Negative", "Neutral", "Positive")
LOWER_LABELS: tuple[str, ...] = ("positive", "negative", "neutral")

# Lexicon scorer constants (rule-based valence scoring in the style of
# Hutto and Gilbert, ICWSM 2014).
BOOST_STEP = 0.293           # added (booster) or subtracted (dampener) per degree word
BOOST_DECAY = (1.0, 0.95, 0.9)  # scale for modifiers 1, 2 and 3 tokens earlier
NEGATION_FACTOR = -0.74      # a negator in the three preceding tokens flips and damps
BUT_BEFORE = 0.5             # weight of tokens before the first "but"
BUT_AFTER = 1.5              # weight of tokens after it
COMPOUND_ALPHA = 15.0        # normalisation constant of the compound score

# Result tables, their columns and the batch interval of the analysis stage.
BATCH_SECONDS = 5
