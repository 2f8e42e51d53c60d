"""Java regular expressions for whitespace, words, links and tags.

Some patterns also filter or trim their matches. A lambda over the array of matches would be more readable, but
Spark evaluates lambdas in interpreted mode, which costs several times as much per token as the regex.
"""

# Java's \s and \w match only ASCII. These character class bodies cover all of Unicode.
_SPACES = r"\p{IsWhite_Space}\x1c-\x1f"
_WORD_CHARACTERS = r"\p{L}\p{N}_"

SPACE = f"[{_SPACES}]"
NON_SPACE = f"[^{_SPACES}]"
WORD_CHARACTER = f"[{_WORD_CHARACTERS}]"
PUNCTUATION = f"[^{_WORD_CHARACTERS}{_SPACES}]"
NON_ALPHANUMERIC_ASCII = f"[^A-Za-z0-9{_SPACES}]"
UPPER_CASE = r"\p{IsUppercase}"
LOWER_CASE = r"\p{IsLowercase}"

# Any run of whitespace other than a single ASCII space.
IRREGULAR_WHITESPACE = f"{SPACE}(?:{SPACE}+|(?<! ))"

# Links and tags. All of these can match starting mid-word.
URL = f"http{NON_SPACE}+"
URL_OR_WWW = rf"http{NON_SPACE}+|www[^\n]{NON_SPACE}+"
HASHTAG = f"#({WORD_CHARACTER}+)"
MENTION = "@([A-Za-z0-9_]+)"

# Matches a Markdown link, \[.*?\]\(.*?\), or captures the rest of the line in groups 1 and 2 if no link can close.
# Without the second alternative, a line full of brackets would be rescanned from each bracket.
MARKDOWN_LINK_OR_REST = r"(?d)\[(?:(?>.*?\]\().*?\)|(?<=(\[))(.*))"

# The patterns below match every candidate token. Group 1 captures the part to keep and is empty for rejected tokens.

# A run of non-digit word characters, captured if it is 2 to 15 characters long and does not start with _.
_NON_DIGIT = r"[\p{L}\p{Nl}\p{No}_]"
ALPHA_WORD = f"((?!_){_NON_DIGIT}{{2,15}}+)(?!{_NON_DIGIT})|{_NON_DIGIT}+"

# A word including apostrophes, captured without a trailing 's. Digit-only tokens are rejected.
_CLOUD_WORD_END = f"(?:'s)?(?![{_WORD_CHARACTERS}'])"
CLOUD_WORD = rf"\p{{Nd}}++{_CLOUD_WORD_END}|({WORD_CHARACTER}++[{_WORD_CHARACTERS}']*?){_CLOUD_WORD_END}"

# A whitespace-delimited token, stripped of surrounding ASCII punctuation if at least three characters remain.
_TOKEN_CORE = rf"[^\p{{Punct}}{_SPACES}]{NON_SPACE}+[^\p{{Punct}}{_SPACES}]"
# Fast path: most tokens are a-z followed by a space, so trying that first avoids the slow Unicode classes.
_LOWERCASE_WORD = "[a-z]++(?= )"
STRIPPED_TOKEN = rf"(?:\p{{Punct}}++(?={_TOKEN_CORE}))?({_LOWERCASE_WORD}|{_TOKEN_CORE}|{NON_SPACE}+)(?: |{NON_SPACE}*+ ?+)"
