"""Finding licence texts by the digest of their canonical form, with built-in
Spark functions only.

Two copies of a licence differ in case, punctuation, line breaks, spelling and
the copyright line. The canonical form drops all that, so entire texts can be
looked up in a table of digests.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.llm.licence_texts import LICENCES
from moodwire.sources.tables import read_table

#: Spellings and wordings that count as the same.
SPELLINGS = {"licence": "license", "licences": "licenses", "licenced": "licensed", "sub-license": "sublicense",
             "organisation": "organization", "authorised": "authorized", "favour": "favor", "whilst": "while",
             "acknowledgement": "acknowledgment", "non-infringement": "noninfringement", "http": "https",
             "copyright-holder": "copyright-owner", "copyright-holders": "copyright-owners"}

#: Lines that say who holds the copyright. Lines of a running text can begin with the same words, depending on where they are broken.
COPYRIGHT_LINE = (
    r"^\W*(copyright\b(?![.-]|\W*($|(notices?|holders?|owners?|ownership|laws?|licen[cs]es?|licensed|interests?|treaty|statement|disclaimer|"
    r"doctrines|permission|protection|infringement|resulting|and|or|of|on|in|if|is|are|as|to|for|also|line|then|patent|including|the (software|library))\b|the$))"
    r"|\(c\)(?!\W*($|(you|under|representations|the licen[cs]es?)\b|the$))|©|all rights reserved)")
#: Where the Free Software Foundation had its office when a copy was made.
OFFICES = ("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place, Suite 330, Boston, MA 02111-1307",
           "59 Temple Place - Suite 330, Boston, MA 02111-1307", "675 Mass Ave, Cambridge, MA 02139")
_OFFICE = re.compile(r"51 Franklin St(?:reet)?, Fifth Floor, Boston,? MA\s+02110-1301")
_END = "END OF TERMS AND CONDITIONS"


def canonical(text: Column) -> Column:
    """Lower-case words without copyright lines, each between two spaces."""
    lines = F.filter(F.split(F.lower(text), "\n"), lambda x: ~x.rlike(COPYRIGHT_LINE))
    # Every word keeps a space of its own on either side, so replacements cannot overlap.
    words = F.concat(F.lit(" "), F.regexp_replace(F.array_join(lines, " "), r"[^\p{L}\p{N}]+", "  "), F.lit(" "))
    for variant, usual in SPELLINGS.items():
        spaced = [" " + w.replace("-", "  ") + " " for w in (variant, usual)]
        words = F.replace(words, F.lit(spaced[0]), F.lit(spaced[1]))
    return F.trim(words)


def digest(text: Column) -> Column:
    """Digest of the canonical form; null if nothing is left of the text."""
    words = canonical(text)
    return F.when(words != "", F.md5(words))


def long_licences() -> list[tuple[str, str]]:
    """(licence, text) of the licences in `licence_files`, with and without the
    instructions after their terms, and with every address of the publisher."""
    rows = []
    for file in sorted(files("moodwire.llm").joinpath("licence_files").iterdir(), key=lambda x: x.name):
        text = file.read_text("utf-8")
        terms, end, _ = text.partition(_END)
        for form in {text, terms, terms + end}:
            rows += [(file.name.removesuffix(".txt"), x) for x in {_OFFICE.sub(office, form) for office in (*OFFICES, r"\g<0>")}]
    return rows


def known_licences(spark: SparkSession) -> DataFrame:
    """(digest, licence) of all known texts: some hundred rows at most."""
    rows = [(name, text) for name, texts in LICENCES.items() for text in texts] + long_licences()
    return spark.createDataFrame(rows, "licence string, text string").select(
        digest(F.col("text")).alias("digest"), "licence").dropDuplicates(["digest"])


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per document: doc_id, digest, licence, notices.

    `licence` is set if the entire text is a known licence, `notices` lists the
    known licences that single entire lines of it state. `known` (digest,
    licence) must be small enough to broadcast. A null or blank text has no
    digest. Repeated rows are documents of their own."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    entire = F.array(F.struct(F.lit(True).alias("entire"), digest(text).alias("digest")))
    lines = F.transform(F.split(text, "\n"), lambda x: F.struct(F.lit(False).alias("entire"), digest(x).alias("digest")))
    numbered = docs.select("doc_id", "text").withColumn("_row", F.monotonically_increasing_id())
    parts = numbered.select("doc_id", "_row", F.inline(F.concat(entire, lines)))
    found = parts.where("entire or digest is not null").join(F.broadcast(known), "digest", "left")
    return found.where("entire or licence is not null").groupBy("_row", "doc_id").agg(
        F.max(F.when(F.col("entire"), F.col("digest"))).alias("digest"),
        F.max(F.when(F.col("entire"), F.col("licence"))).alias("licence"),
        F.array_sort(F.collect_set(F.when(~F.col("entire"), F.col("licence")))).alias("notices")).drop("_row")


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licences among all documents and their lines."""
    return scan_licences(read_table(spark, tables_dir, "documents"), known_licences(spark))
