"""Labelled examples of personal data that no strict pattern finds, and of what only looks like it.

All values are made up from random digits and words; none belongs to a person. They cover local
phone numbers, account and identity numbers, cards in a row, IPv6 and MAC addresses and e-mail
addresses with a spelled-out "at", next to dates, times, versions, plain numbers and the like.
"""

from __future__ import annotations

import random
import re

# In a form, # is a digit, ~ a hexadecimal digit, and <name>, <host>, <word> and <card> are filled in.
PRIVATE = {
    "call |phone: |tel. |Mobile |fax |my number is |ask for |": (
        "(###) ###-####", "###-###-####", "###.###.####", "0## #### ####", "0###/#######", "0# ## ## ## ##",
        "(0##) ######", "1-###-###-####", "1 (###) ###-####", "(1) (###) ###-####"),
    "call |phone: |tel. |mobile |fax |contact ": ("##########", "0##########", "### ####", "###-####"),
    "account |iban |Account no. ": ("DE## #### #### #### #### ##", "GB##ABCD##############", "##########", "### ######"),
    "ssn |social security |": ("###-##-####",),
    "card |paid with |": ("<card> <card>", "<card> <card> <card>"),
    "from |host |address:|seen at |": (
        "~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~", "2001:db8::~~~~:~~~~", "fe80::~~~~:~~~~:~~~~:~~~~", "2a0~:~~~~:~~~~::~",
        "2a0~:~~~~::~", "~~:~~:~~:~~:~~:~~"),
    "mail |write to |contact: |": (
        "<name> (at) <host>.com", "<name>[at]<host>.org", "<name> (AT) <host> (DOT) net", "<name>.<name> [at] <host> [dot] de",
        "<name>##(at)<host>.co.uk", "<name> (at) <host>"),
}
HARMLESS = {
    "build |order |in |of |": ("#####", "######", "########", "#########", "##########", "################", "# ### ###",
                               "### ### ###", "################ ################", "#############", "####################"),
    "mail |card |call |number ": ("################", "################ ################"),
    "on |since |": ("20##-0#-1#", "0#/1#/20##", "1#.0#.20##", "20##-0#-1# 1#:2#:3#", "19##-20##", "19## 20## 20##"),
    "at |took |": ("1#:2#:3#", "0#:0#:5#", "1#:2#:3#:4#"),
    "version |release |": ("##.#.#####", "#.##.#.####", "#.#.#-######"),
    "isbn |": ("978-#-##-######-#",),
    "value |about |": ("#.########", "##.######", "-#.#####", "######.##"),
    "ratio |in |": ("#:#:#:#", "##:##:##", "a::b::c", "add::face::bed"),
    "commit |id |token = \"": ("~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~", "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~"),
    "we |": ("meet (at) noon", "look [at] this", "sold (at) cost", "<word> (at) the <word>", "<word> (at) <word> again"),
}
NAMES = "anna ben carla david emma felix greta hugo ines jonas kim lena marco nora omar paula rosa sven tara willi".split()
HOSTS = "mail post example company office school studio webmail inbox letters".split()
WORDS = "the a river and stone went over green house with some old light table under morning for it".split()


def check_digit(digits: str) -> str:
    """The digit that completes a card number."""
    doubled = [int(d) * 2 for d in digits[::-2]]
    return str(-(sum(map(int, digits[-2::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10)


def personal_examples(repeats: int = 40, seed: int = 1) -> list[tuple[str, bool]]:
    """(text, whether it holds personal data), each form ``repeats`` times in varying company."""
    pick = random.Random(seed)

    def card() -> str:
        digits = "4" + "".join(pick.choices("0123456789", k=14))
        return digits + check_digit(digits)

    fill = {"#": lambda: pick.choice("0123456789"), "~": lambda: pick.choice("0123456789abcdef"), "<card>": card,
            "<name>": lambda: pick.choice(NAMES), "<host>": lambda: pick.choice(HOSTS), "<word>": lambda: pick.choice(WORDS)}
    some_words = lambda: " ".join(pick.choices(WORDS, k=pick.randint(0, 5)))
    examples = []
    for private, groups in ((True, PRIVATE), (False, HARMLESS)):
        for leads, forms in groups.items():
            for form in forms * repeats:
                value = re.sub("[#~]|<[a-z]+>", lambda m: fill[m[0]](), form)
                if pick.random() < 0.2:
                    value = value.upper()
                end = pick.choice(("", " ", ".", ", ", "\n"))
                examples.append((f"{some_words()} {pick.choice(leads.split('|'))}{value}{end}{some_words() if end.strip('.') else ''}",
                                 private))
    return examples
