"""Labelled examples of phone numbers and e-mail addresses that no exact rule covers.

A bounded set: every form below is filled with random digits and words ``COPIES`` times. The
forms follow how numbers, dates, amounts and identifiers are written in English, German,
French and Spanish texts. They stand after plain words, after words that announce a phone
number or an address, and after words that announce another kind of number.
"""

from __future__ import annotations

import random
import re

COPIES = 24

# '#' is any digit, '*' one from 1 to 9; {y} {m} {d} year, month and day, {h} {s} hour and minute, {w} a word, {t} the end of a domain.
PHONES = ["(*##) ###-####", "(*##)###-####", "*##-###-####", "*##.###.####", "*## ### ####", "1-*##-###-####", "1 (*##) ###-####", "(0*##) ######", "(0*#) #### ####",
          "0*## ######", "0*## #######", "0*##/#######", "0*#/########", "0*##-#######", "0*## ### ####", "0*# #### ####", "0* ## ## ## ##", "0*.##.##.##.##",
          "0*-##-##-##-##", "0049 *## #######", "0033 * ## ## ## ##", "0034 *## ### ###"]
# Numbers of these forms are phone numbers only where the words before say so.
ANNOUNCED_PHONES = ["###-####", "*## ### ###", "*## ## ## ##", "*##-###-###", "*########", "*#########", "0*########", "0*##########", "*## ####-##"]
ADDRESSES = ["{w}.{w} (at) {w} (dot) {t}", "{w} (at) {w} (dot) {t}", "{w}(at){w}(dot){t}", "{w}(at){w}.{t}", "{w} (at) {w}.{t}", "{w}.{w}## [at] {w} [dot] {t}", "{w}[at]{w}.{t}",
             "{w} [at] {w}-{w}.{t}", "{w}@{w} (dot) {t}", "{w}@{w}[dot]{t}", "{w}.{w} @ {w}.{t}", "{w}_{w} (at) {w} (dot) {w} (dot) {t}"]
DATES = ["{y}-{m}-{d}", "{d}.{m}.{y}", "{m}/{d}/{y}", "{d}-{m}-{y}", "{y}/{m}/{d}", "{y}{m}{d}", "{y}-{m}-{d} {h}:{s}", "{d}.{m}.{y} {h}:{s}", "{y}-{m}-{d} {h}:{s}:{s}", "{h}:{s}:{s}",
         "{h}:{s}-{h}:{s}", "{h}:{s} - {h}:{s}", "{h}.{s} - {h}.{s}", "{y}-{y}", "{y} - {y}", "{y}/{y}", "{d}.{m}. - {d}.{m}.{y}"]
NUMBERS = ["*###-*###", "978-*-###-#####-#", "978-*-####-####-#", "*-###-#####-#", "0-###-#####-#", "978*#########", "*.###.###", "*##.###.###", "* ### ###", "*#.###.###.###", "* ### ### ###",
           "0.########", "*.#######", "*##.######", "*#.#### *#.####", "*###############", "*### #### #### ####", "*###-####-####-####", "*############### *###############", "#### #### #### #### ##",
           "*##-#######-#######", "*####-####", "*.#.#.#.#", "*##.*##.*##.*##.*##", "*:# *:# *:#", "000*####", "00000*###"]
OTHER_SIGNS = ["{w} (at) {w}", "{w} [at] {w}", "{w} @ {w}", "{w}@{w}", "*# @ *.##", "{w} @ *.##", "{w} (at) *.##", "{w} (at) {h}.{s}", "*## @ *##", "{w} [at] {h}.{s}"]

PLAIN = ["", "and ", "Then the ", "with ", "la ", "der ", "pour les ", "It was: ", "(", "- "]
CONTACT = ["Call ", "call me at ", "Tel. ", "Tel.: ", "Phone: ", "phone number ", "Fax ", "mobile: ", "Telefon ", "Telefonnummer: ", "Handy ", "Téléphone : ", "Appelez le ", "Teléfono: ", "Llame al ",
           "Kontakt: ", "contact "]
IDENTIFIER = ["order ", "Order no. ", "ISBN ", "invoice ", "ref. ", "ID: ", "id=", "Rechnung Nr. ", "Bestellnummer ", "facture no ", "pedido ", "version ", "ticket #", "card ", "IBAN ", "account "]


def labelled_places() -> list[tuple[str, float]]:
    """Texts with one place each, and whether that place is personal data (1) or not (0)."""
    rng = random.Random(1)

    def fill(form: str) -> str:
        def value(match: re.Match) -> str:
            low, high, width = {"y": (1900, 2039, 4), "m": (1, 12, 2), "d": (1, 28, 2), "h": (0, 23, 2), "s": (0, 59, 2), "#": (0, 9, 1), "*": (1, 9, 1)}[match[0].strip("{}")]
            return f"{rng.randint(low, high):0{width}}"

        form = re.sub(r"\{w\}", lambda _: "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9))), form)
        form = re.sub(r"\{t\}", lambda _: rng.choice(["com", "org", "net", "de", "fr", "es", "eu", "info", "co"]), form)
        return re.sub(r"\{[ymdhs]\}|[#*]", value, form)

    kinds = [(PHONES, PLAIN + CONTACT, 1.0), (ANNOUNCED_PHONES, CONTACT, 1.0), (ADDRESSES, PLAIN + CONTACT, 1.0),
             (PHONES + ANNOUNCED_PHONES, IDENTIFIER, 0.0), (ANNOUNCED_PHONES, PLAIN, 0.0), (DATES + NUMBERS, PLAIN + CONTACT + IDENTIFIER, 0.0), (OTHER_SIGNS, PLAIN + CONTACT, 0.0)]
    return [(rng.choice(before) + fill(form) + rng.choice(["", ", ", " and"]), label)
            for forms, before, label in kinds for form in forms for _ in range(COPIES)]
