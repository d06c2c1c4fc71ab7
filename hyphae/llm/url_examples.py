"""A small synthetic training set of labelled URLs, for use until real labels are available."""

import random

from pyspark.sql import DataFrame, SparkSession

from hyphae.sources.tables import create_small_df

URLS_PER_WORD = 6

# Words typical of sites to exclude from a training corpus: adult content, gambling, spam, scams and
# piracy.
_BLOCKED_WORDS = """adult porn xxx escort nude fetish casino poker betting jackpot roulette slots spam
    linkfarm clickbait backlinks viagra pills payday replica phishing malware scam giveaway warez
    torrent keygen cracked gambling lottery""".split()
# Words typical of sites to include.
_ALLOWED_WORDS = (
    """news science library museum history health recipes travel garden music school
    university research journal wiki docs manual tutorial weather sports council nature books forum
    software engineering language gallery fishing teaching""".split()
)
# URL components independent of the label; the domains are those reserved for examples.
_NEUTRAL_WORDS = "best daily hub zone world online club city my top 24 central".split()
_PREFIXES = ("", "", "www.", "m.", "blog.", "en.")
_DOMAINS = ("example.com", "example.org", "example.net", "example", "test")
_FOLDERS = ("", "en/", "de/", "fr/", "es/", "page/", "2024/")
_PATH_SUFFIXES = ("", "/", ".html")


def generate_example_urls(spark: SparkSession, seed: int = 0) -> DataFrame:
    """Generate URLs with a `blocked` label, in triples that differ only in one keyword.

    Each triple uses a blocked word, an allowed word and a random string. The random string teaches
    the model to allow unknown sites.
    """
    rng, rows = random.Random(seed), []
    for i in range(URLS_PER_WORD):
        for blocked_word, allowed_word in zip(
            _BLOCKED_WORDS, _ALLOWED_WORDS, strict=True
        ):
            neutral = rng.choice(_NEUTRAL_WORDS)
            template = rng.choice(
                ("{}", f"{{}}-{neutral}", f"{neutral}-{{}}", f"{neutral}{{}}")
            )
            site, slug = (
                (template, rng.randrange(10**5)) if i % 3 else (neutral, template)
            )
            host = f"{rng.choice(_PREFIXES)}{site}.{rng.choice(_DOMAINS)}"
            url = f"https://{host}/{rng.choice(_FOLDERS)}{slug}{rng.choice(_PATH_SUFFIXES)}"
            random_word = "".join(
                rng.choices("".join(_ALLOWED_WORDS + _BLOCKED_WORDS), k=8)
            )
            for word in (blocked_word, allowed_word, random_word):
                rows.append({"url": url.format(word), "blocked": word == blocked_word})
    return create_small_df(spark, rows, "url string, blocked boolean").coalesce(1)
