"""Recognise licences in texts by their sentences.

Texts and known licence sentences are cut alike at punctuation and addresses,
and every part of a known sentence has an identifier.  A rule is the sequence
of identifiers of all parts that a notice or licence text consists of.  The
identifiers found in a text, in order, are matched against the rules.  So changed line breaks,
case, punctuation and quotes don't matter, but a missing part does.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.license_rules import RENAMED, RULES, SENTENCES, WORDINGS
from keyflow.llm.storage import table

#: Marks the places where a text is cut, and line breaks that may end a part or wrap it.
CUT, WRAP = "\u0001", "\u0002"
#: What may stand between two words of a known sentence.
GAP = f"[ {WRAP}]+"
#: A line that names licences by their SPDX identifiers.
SPDX = r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)"


def cut(text: Column) -> Column:
    """A text in lower case, with runs of anything but letters and digits as one space, and marks around its parts.

    ``CUT`` stands at ``.``, ``!``, ``?``, ``;`` or ``:`` before white space
    or the end, at lines without letters and digits, and around web addresses,
    whose ``http`` or ``https`` is left out.  ``WRAP`` stands at line breaks
    before a capitalised word: a title may end there, or a sentence go on.
    Other line breaks, and comment signs at the start of lines, are spaces.
    A version with a plus sign is that "or later", and ``WORDINGS`` are made equal.
    """
    marked = F.regexp_replace(text, r"(?<=\d)\+", " or later")
    marked = F.regexp_replace(marked, r"https?://(\S+)", f"{CUT} $1{CUT} ")
    marked = F.regexp_replace(marked, rf"[.!?;:]+(?=[\s{CUT}]|$)|\n(?=[^\p{{L}}\p{{N}}\n]*\n)", f"{CUT} ")
    marked = F.regexp_replace(marked, r"\n(?=[^\p{L}\p{N}\n]*\p{Lu})", f"{WRAP} ")
    plain = F.regexp_replace(F.lower(F.concat(F.lit(f"{CUT} "), marked, F.lit(CUT))), rf"[^\p{{L}}\p{{N}}{CUT}{WRAP}]+", " ")
    for wording, same in WORDINGS:
        plain = F.regexp_replace(plain, wording.replace(" ", GAP), same)
    return plain


def _either(phrases: list[list[str]]) -> str:
    """A regular expression for any of some lists of words, with common beginnings written once."""
    ways = [word + _either([p[1:] for p in same]) for word, same in groupby(sorted(filter(None, phrases)), lambda p: p[0])]
    return f"(?:{GAP}(?:{'|'.join(ways)})){'?' if [] in phrases else ''}" if ways else ""


def scan_licenses(docs: DataFrame, known: dict[str, str] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """The licences that documents state: one row per document and licence.

    ``docs`` has ``doc_id`` and ``text``.  Returns ``doc_id``, ``license`` and
    ``n_matches``, the number of places where one of its rules matches or an
    ``SPDX-License-Identifier`` line names it.  A statement that all rights are
    reserved is ``LicenseRef-all-rights-reserved``, also above a licence.  Only
    known sentences count: others may stand between those of a rule.  Null and
    empty texts state none, the matches of repeated ids are added up, and rows
    without an id are left out.
    """
    sentences = docs.sparkSession.range(1).select(F.transform(F.split(F.lit("\n\n".join(known.values())), "\n\n"), cut)).first()[0]
    parts = {name: [p.strip() for p in s.split(CUT) if p.strip()] for name, s in zip(known, sentences, strict=True)}
    codes = {part: f",{i}," for i, part in enumerate(dict.fromkeys(p for own in parts.values() for p in own))}
    wanted = list(dict.fromkeys((name, "".join(codes[p] for s in rule for p in parts[s])) for name, rule in rules))

    def constant(values) -> Column:
        return F.split(F.lit("\n".join(values)), "\n")

    found = F.regexp_extract_all(cut(F.col("text")), F.lit(f"(?<=[{CUT}{WRAP}])({_either([p.split() for p in codes])}) ?(?=[{CUT}{WRAP}])"), F.lit(1))
    code_of = F.map_from_arrays(constant(codes), constant(codes.values()))
    in_order = F.array_join(F.transform(found, lambda x: F.element_at(code_of, F.trim(F.regexp_replace(x, GAP, " ")))), "")
    named = F.transform(F.regexp_extract_all("text", F.lit(SPDX), F.lit(1)), lambda x: F.split(F.regexp_replace(x, r"[()]|\s+WITH\s+[^\s()]+", ""), r"\s+(?:AND|OR)\s+"))
    spelled = {x.lower(): x for x, _ in rules} | {old.lower(): new for old, new in RENAMED.items()}
    spelling = F.map_from_arrays(constant(spelled), constant(spelled.values()))
    named = F.transform(F.flatten(named), lambda x: F.struct(F.coalesce(F.element_at(spelling, F.lower(x)), x).alias("license"), F.lit(1).cast("long").alias("n")))

    sequence = docs.where("doc_id is not null").select("doc_id", in_order.alias("codes"), named.alias("named")).where("codes != '' or size(named) > 0")
    all_rules = F.arrays_zip(constant(n for n, _ in wanted).alias("license"), constant(c for _, c in wanted).alias("codes"))
    matching = F.filter(all_rules, lambda r: F.contains("codes", r["codes"]))
    times = F.transform(matching, lambda r: F.struct(r["license"].alias("license"), ((F.length("codes") - F.length(F.replace("codes", r["codes"], F.lit("")))) / F.length(r["codes"])).cast("long").alias("n")))
    each = sequence.select("doc_id", F.explode(F.concat(times, "named")).alias("match"))
    return each.groupBy("doc_id", F.col("match.license").alias("license")).agg(F.sum("match.n").alias("n_matches"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences stated in the texts of the whole ``documents`` table."""
    return scan_licenses(table(spark, sf_dir, "documents"))
