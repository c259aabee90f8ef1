"""A small labelled table from which the personal-data tagger learns.

All numbers, names and addresses are made up at random.
"""

from __future__ import annotations

import random

#: Patterns by kind: # is a digit, N 0 to 255, x a hex digit, w a word; a blank kind isn't personal data.
PATTERNS = {
    "email": ["w@w.w", "w.w@w.w", "w_##@w-w.w.w", "w@w", "w (at) w (dot) w", "w [at] w.w", "w(at)w.w", "w.w [at] w [dot] w"],
    "ip": ["N.N.N.N", "xxxx:xxxx:xxxx:xxxx:xxxx:xxxx:xxxx:xxxx", "xxxx:xxx::xxxx", "xxxx::xxxx:xx:x"],
    "card": ["################", "#### #### #### ####", "####-####-####-####", "####.####.####.####", "#### ###### #####"],
    "phone": [
        "(###) ###-####", "###-###-####", "###.###.####", "+# (###) ###-####", "+## ## #### ####", "+## ### #######",
        "0## #######", "0### ######", "0# ## ## ## ##", "00## ### #######", "(0##) ### ####", "0##/#######",
    ],
    "": [
        "20##-0#-1#", "1#.0#.20##", "0#/1#/20##", "19##", "20##", "1#:##", "0#:##:##", "#,###.##", "$##.##", "##.#", "#.##", "##%", "#", "##", "###", "####",
        "#####", "######", "########", "#########", "##########", "17########", "17###########", "978##########", "978-#-##-######-#", "#.#.#", "w#.##",
        "##-##", "###-###", "##,###,###", "w-####", "WW-####-###", "#### ###", "# ### ###", "@w", "# @ $#", "@", "w (w) w", "(##)", "[#]", "[#, ##]", "#w",
        'w = "xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx"', "xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx", "xxxxxxxx-xxxx-xxxx-xxxx-xxxxxxxxxxxx", "w##w###",
        "# # # # # # # # # # #", "## ## ## ##", "### ### ### ### ### ###", "##.## ##.## ##.##", "#x#x#", "################################",
    ],
}
CUES = {"email": ["mail", "email", "contact"], "ip": ["ip", "host", "from"], "card": ["card", "visa", "paid"], "phone": ["call", "phone", "tel", "fax"], "": ["on", "no", "page", "order"]}
BETWEEN = ["", "", "", "", ".", ",", "!!", "***", ")", " |", ";", ":"]


def _word(pick: random.Random) -> str:
    word = "".join(pick.choice("aeiounrstlmdhé") for _ in range(pick.choice((1, 2, 3, 4, 5, 6, 8, 11))))
    return pick.choice((word, word, word, word.capitalize(), word.upper()))


def _filled(pattern: str, pick: random.Random) -> str:
    fill = {
        "#": lambda: pick.choice("0123456789"),
        "N": lambda: str(pick.randrange(256)),
        "x": lambda: pick.choice("0123456789abcdef"),
        "w": lambda: "".join(pick.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(pick.randrange(2, 9))),
        "W": lambda: pick.choice("ABCDEFGHKLMNPRSTUVWXYZ"),
    }
    words = pattern.replace("(at)", "(\0)").replace("(dot)", "(\1)").replace("[at]", "[\0]").replace("[dot]", "[\1]")
    return "".join(fill[c]() if c in fill else c for c in words).replace("\0", "at").replace("\1", "dot")


def labelled_examples(size: int = 1500, seed: int = 1) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Short texts with the kind, start and end (exclusive) of the personal data in them."""
    pick, rows = random.Random(seed), []
    for _ in range(size):
        text, spans = "", []
        for _ in range(pick.choice((1, 1, 2, 3))):
            kind = pick.choice(("email", "ip", "card", "phone", "", "", "", ""))
            before = [_word(pick) for _ in range(pick.randrange(4))]
            if pick.random() < 0.3:
                before.append(pick.choice(CUES[kind]) + pick.choice(("", ":")))
            text += "".join(w + pick.choice(("", "", ",", ".")) + " " for w in before)
            found = _filled(pick.choice(PATTERNS[kind]), pick)
            if kind:
                spans.append((kind, len(text), len(text) + len(found)))
            text += found + pick.choice(BETWEEN) + " "
        rows.append((text + _word(pick), spans))
    return rows
