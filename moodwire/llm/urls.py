"""Judging page addresses by host rules and a weighted vocabulary."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.sources.tables import read_table

# Each entry holds the forms of one word or several names of one thing, which count once.
#: One of these anywhere in an address is enough to reject it.
STRICT_TERMS = ("porn porno pornos pornstar pornstars", "xxx", "hentai", "milf milfs", "camgirl camgirls", "camsex sexcam sexcams", "sexchat",
                "gangbang", "blowjob blowjobs", "bukkake", "creampie", "upskirt", "shemale shemales", "keygen keygens")
#: In a host's name these say what the site offers, so there they are strict, too. In a path they may be the topic of a text, and are soft.
TRADE_TERMS = ("casino casinos kasino", "poker", "roulette", "blackjack", "baccarat", "sportsbook sportsbooks", "bookie bookies",
               "escort escorts callgirl callgirls", "viagra sildenafil kamagra", "cialis tadalafil levitra", "warez", "ad ads advert adverts",
               "adserver adservers adclick adclicks", "popunder popunders", "spam spams spammer spammers", "linkfarm linkfarms")
#: Several different ones of these are needed, or one beside words of the sales talk.
SOFT_TERMS = ("adult", "sex sexy", "nude nudes naked", "erotic erotica", "fetish fetishes", "webcam webcams", "stripper strippers striptease",
              "hookup hookups", "dating", "singles", "swinger swingers", "bet bets betting bettor bettors", "gamble gambles gambler gamblers gambling",
              "slot slots", "jackpot jackpots", "bingo", "lottery lotteries lotto", "bookmaker bookmakers", "wager wagers",
              "pill pills", "pharmacy pharmacies pharma apotheke pharmacie farmacia drugstore drugstores", "meds", "steroid steroids",
              "xanax valium", "tramadol", "phentermine", "weightloss", "phishing", "malware", "clickbait", "popup popups", "crack cracks cracked",
              "torrent torrents", "serials", "replica replicas", "counterfeit", "loan loans", "payday", "forex")
#: Words that sell the things above. Harmless shops and texts use them as well, so they count half in a path and never reject an address alone.
SALES_TERMS = ("free", "win wins winner winners winning", "cheap cheaper cheapest", "buy buying", "order", "discount discounts discounted",
               "bonus bonuses", "deal deals", "offer offers", "sale sales", "bargain bargains", "coupon coupons", "promo promos promotion promotions",
               "prize prizes", "reward rewards", "earn", "cash money", "rich", "instant", "guaranteed", "unlimited", "lucky", "hot", "best", "online",
               "overnight", "bulk")

JUDGED = "page_id long, host string, path string, rule string, verdict string, strict_hits array<string>, soft_hits array<string>"

_ADDRESS = re.compile(r"(?s).*?://([^/?#]*)([^?#]*)")
_UPPER = {c: c + 32 for c in range(65, 91)}


@lru_cache(maxsize=4)
def vocabulary(strict: tuple[str, ...], trade: tuple[str, ...], soft: tuple[str, ...], sales: tuple[str, ...]) -> ahocorasick.Automaton:
    """One automaton over the forms of all terms, each with the first form of
    its term and its kind; a form in several lists has the first one's kind."""
    found = ahocorasick.Automaton()
    for kind, terms in (("sales", sales), ("soft", soft), ("trade", trade), ("strict", strict)):
        for forms in map(str.split, terms):
            for form in forms:
                found.add_word(form, (len(form), forms[0], kind))
    if len(found):
        found.make_automaton()
    return found


def term_hits(text: str, words: ahocorasick.Automaton) -> set[tuple[str, str]]:
    """The distinct terms, with their kinds, that stand in a lower-case text
    with no letter right before or after them."""
    hits = set()
    for end, (length, term, kind) in words.iter(text) if len(words) else ():
        begin = end - length
        if not (begin >= 0 and text[begin].isalpha() or text[end + 1:end + 2].isalpha()):
            hits.add((term, kind))
    return hits


def host_rule(host: str, path: str, rules: Mapping[str, Sequence[tuple[str, str]]]) -> tuple[str, str] | None:
    """The longest rule (host and path together) for the host or a parent
    domain whose path the address's path begins with, and its verdict."""
    labels, best = host.split("."), None
    for i in range(len(labels)):
        domain = ".".join(labels[i:])
        for start, verdict in rules.get(domain, ()):
            if path.startswith(start) and (best is None or len(domain + start) > len(best[0])):
                best = (domain + start, verdict)
    return best


def judge_urls(pages: DataFrame, rules: Mapping[str, str], strict: Sequence[str] = STRICT_TERMS, trade: Sequence[str] = TRADE_TERMS,
               soft: Sequence[str] = SOFT_TERMS, sales: Sequence[str] = SALES_TERMS, soft_needed: int = 2) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, strict_hits, soft_hits.

    `rules` maps a host and path such as `example.com/de/` to allow or block. A
    rule decides for its host and all subdomains. Without a rule, the words of
    host and path decide; what follows them is not searched. An address is
    blocked for one strict term, one `trade` term in the host, or a weight of
    `soft_needed`: different soft and trade terms weigh 1 each, and beside them
    `sales` terms weigh 1 in the host and 1/2 in the path. Each term is a string of
    forms that count once. A null address, or one without `://`, has an
    empty host and path and is allowed."""
    by_host: dict[str, list[tuple[str, str]]] = {}
    for rule, verdict in rules.items():
        host, slash, path = rule.partition("/")
        by_host.setdefault(host, []).append((slash + path, verdict))
    terms = tuple(strict), tuple(trade), tuple(soft), tuple(sales)

    def judge(url: str | None) -> tuple:
        parts = _ADDRESS.match(url or "")
        host, path = (parts[1].translate(_UPPER), parts[2]) if parts else ("", "")
        words = vocabulary(*terms)
        named, written = term_hits(host.lower(), words), term_hits(path.lower(), words)
        hard = {term for term, kind in named | written if kind == "strict"} | {term for term, kind in named if kind == "trade"}
        topics = {term for term, kind in named | written if kind in ("trade", "soft")} - hard
        selling = {term: 0.5 for term, kind in written if kind == "sales"} | {term: 1 for term, kind in named if kind == "sales"}
        bad = hard or topics and len(topics) + sum(selling.values()) >= soft_needed
        rule, verdict = host_rule(host, path, by_host) or (None, "block" if bad else "allow")
        return host, path, rule, verdict, sorted(hard), sorted(topics | selling.keys())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, kinds = ["host", "path", "rule", "verdict", "strict_hits", "soft_hits"], [pa.string()] * 4 + [pa.list_(pa.string())] * 2
        for batch in batches:
            columns = zip(*map(judge, batch.column("url").to_pylist())) if batch.num_rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), *map(pa.array, columns, kinds)], ["page_id", *names])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string")).mapInArrow(run, JUDGED)


#: Hosts with a known verdict.
HOST_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the address of every page."""
    return judge_urls(read_table(spark, tables_dir, "pages"), HOST_RULES)
