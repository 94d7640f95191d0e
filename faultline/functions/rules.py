"""The base masking rule pack, as plain data.

Each rule is (name, pattern, replacement).  Patterns are written in the JVM's
regex syntax because Spark evaluates them; replacements use ``$n`` group
references.  Order is part of the meaning: every rule runs once over the
previous rule's output, so earlier, more specific rules shield text from
later, more general ones.

Log messages are Unicode, and the rules treat them the way a Unicode-aware
regex engine does: a digit is any decimal digit (``\\p{Nd}``), whitespace is
any Unicode space, and a word boundary looks at letters, numbers and ``_`` of
every script.  The JVM's defaults are ASCII-only, so those three classes are
spelled out below instead of using ``\\d``, ``\\s`` and ``\\b``.
"""

from __future__ import annotations

from dataclasses import dataclass

# Unicode whitespace: tab, LF, VT, FF, CR, the file/group/record/unit
# separators U+001C-U+001F, space, NEL, NBSP, Ogham space, the U+2000 block of
# spaces, line and paragraph separators, narrow NBSP, medium math space and the
# ideographic space.
WS_CHARS = r"\t\n\x0B\f\r\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
WS = "[" + WS_CHARS + "]"
# A word character: a letter or number of any script, or underscore.
WORD = r"[\p{L}\p{N}_]"
# Word boundaries at the start and end of a token that begins/ends with a
# word character.  The JVM's look-behind inspects a single UTF-16 unit and so
# misreads a letter outside the Basic Multilingual Plane, while forward
# matching reads whole code points.  The leading boundary is therefore a
# consumed group -- the start of the text or one non-word character -- which
# the replacement puts back as ``$1``.  Every rule using it ends its match on a
# word character, so the consumed character can never belong to an earlier
# match.
B_START = "(^|[^" + WORD[1:-1] + "])"
KEEP = "$1"
B_END = "(?!" + WORD + ")"
# Any decimal digit of any script.
D = r"\p{Nd}"

# Regex flag bits accepted on rules, as the integer ``flags`` field of a rule
# carries them, and the inline modifier each one turns into.
FLAG_MODIFIERS = ((2, "i"), (8, "m"), (16, "s"), (64, "x"))


@dataclass(frozen=True)
class Rule:
    """``needs`` is a literal without which the pattern can't match; a search for it is far cheaper."""

    name: str
    pattern: str
    replacement: str
    flags: int = 0
    needs: str = ""

    @property
    def regex(self) -> str:
        return with_flags(self.pattern, self.flags)


def with_flags(pattern: str, flags: int | None) -> str:
    """Prefix a pattern with the inline modifiers its integer flags ask for."""
    mods = "".join(m for bit, m in FLAG_MODIFIERS if (flags or 0) & bit)
    if "i" in mods:
        mods += "u"
    return f"(?{mods}){pattern}" if mods else pattern


# The 24 base rules, in priority order.
BASE_RULES: tuple[Rule, ...] = (
    Rule("VPC_FLOW_RAWMSG",
         f'"rawmsg"{WS}*:{WS}*"[^"]+"',
         '"rawmsg":"<VPC-FLOW-RECORD>"', needs='"rawmsg"'),
    Rule("ISO8601_TIMESTAMP",
         f"{D}{{4}}-{D}{{2}}-{D}{{2}}[T ]{D}{{2}}:{D}{{2}}:{D}{{2}}[.,]{D}{{3,6}}(?:[-+]{D}{{2}}:{D}{{2}}|Z)?",
         "<TIMESTAMP>"),
    Rule("UUID",
         "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}",
         "<UUID>", needs="-"),
    Rule("IPv4",
         f"{B_START}(?:[0-9]{{1,3}}\\.){{3}}[0-9]{{1,3}}{B_END}",
         KEEP + "<IPv4>", needs="."),
    Rule("ENI_ID",
         f"{B_START}eni-[0-9a-f]{{8,17}}{B_END}",
         KEEP + "<ENI-ID>", needs="eni-"),
    Rule("EPOCH_TIMESTAMP",
         f"{B_START}1[6-9]{D}{{8,11}}{B_END}",
         KEEP + "<EPOCH>", needs="1"),
    Rule("AWS_ACCOUNT_ID",
         f"{B_START}[0-9]{{12}}{B_END}",
         KEEP + "<AWS-ACCOUNT>"),
    Rule("SID",
         r"S-1-[0-9\-]{15,}",
         "<SID>", needs="S-1-"),
    Rule("HEX_CODE",
         f"{B_START}0x[0-9a-fA-F]{{4,}}{B_END}",
         KEEP + "<HEX>", needs="0x"),
    Rule("PORT_NUMBER",
         f"((?:src|dst)?port)(['\"{WS_CHARS}:=]*)({D}{{4,5}}){B_END}",
         "$1$2<PORT>", needs="port"),
    Rule("THREAD_ID",
         f"(ThreadId|threadid)(['\"{WS_CHARS}:=]+)([0-9A-F]{{4}}){B_END}",
         "$1$2<THREAD>", needs="hread"),
    Rule("TRACE_ID",
         f"(trace_id|correlation_id)(['\"{WS_CHARS}:=]+)([0-9a-f\\-]{{30,50}})",
         "$1$2<TRACE-ID>", needs="_id"),
    Rule("WIN_PATH",
         f'[A-Z]:\\\\[^{WS_CHARS}"]+',
         "<WIN-PATH>", needs=":\\"),
    Rule("LINUX_PATH",
         f'/(?:var|opt|usr|tmp)/[^{WS_CHARS}"]+',
         "<LINUX-PATH>", needs="/"),
    Rule("LARGE_NUMBER",
         f"{B_START}[0-9]{{5,10}}{B_END}",
         KEEP + "<NUM>"),
    Rule("JSON_QUOTED_NUMBER",
         f'(":{WS}*")({D}{{1,4}})(")',
         "$1<NUM>$3", needs='":'),
    Rule("JSON_UNQUOTED_NUMBER",
         f'(":{WS}*)({D}+)(?=[,}}{WS_CHARS}\\]])',
         "$1<NUM>", needs='":'),
    Rule("AADSTS_CODE",
         f"{B_START}AADSTS{D}{{4,}}{B_END}",
         KEEP + "AADSTS<CODE>", needs="AADSTS"),
    Rule("DNS_QUESTION_NAME",
         f'("QuestionName"{WS}*:{WS}*")[^"]+(")',
         "$1<HOSTNAME>$2", flags=2, needs='"'),
    Rule("HEX_PACKET_ID",
         f'("(?:InternalPacketIdentifier|Xid|FlagsHex|ProviderGuid|Keywords)"{WS}*:{WS}*["{{]?)'
         f'([0-9a-fA-F\\-]{{4,}})(["}}{WS_CHARS},])',
         "$1<HEX-ID>$3", flags=2, needs='"'),
    Rule("DNS_INFOMSG",
         f'"infomsg"{WS}*:{WS}*"[^"]+"',
         '"infomsg":"<DNS-MSG>"', flags=2, needs='"'),
    Rule("FLOAT_VALUE",
         f"{B_START}{D}+\\.{D}{{3,}}{B_END}",
         KEEP + "<FLOAT>", needs="."),
    Rule("FQDN",
         f"{B_START}(?:[a-z0-9](?:[a-z0-9\\-]{{0,61}}[a-z0-9])?\\.)+"
         f"(?:com|org|net|io|bz|ca|local|gov|edu|uk|gz|co){B_END}",
         KEEP + "<FQDN>", flags=2, needs="."),
    Rule("AGENT_VERSION",
         f'"(?:NXLogVersion|agentversion|NXLogConfVer)"{WS}*:{WS}*"[^"]+"',
         '"<agent-key>":"<VERSION>"', flags=2, needs='"'),
)

BASE_RULE_NAMES: tuple[str, ...] = tuple(r.name for r in BASE_RULES)


def base_rules_frame(spark):
    """The base pack as a DataFrame (ordinal, name, pattern, replacement, flags)."""
    rows = [(i, r.name, r.pattern, r.replacement, r.flags) for i, r in enumerate(BASE_RULES)]
    return spark.createDataFrame(
        rows, "ordinal INT, name STRING, pattern STRING, replacement STRING, flags INT")
