"""Languages covered by each legacy code page, and their non-ASCII letter frequencies."""

from functools import cache

# The non-ASCII letters of each language, in roughly descending order of frequency. For Chinese,
# Japanese and Korean, only the most frequent characters are listed.
LANGUAGES = {
    "Portuguese": "ãçéáíêóõúâàô",
    "Spanish": "óíáéñú¿¡ü",
    "French": "éèàêçôùîâûœëï",
    "German": "üäößé",
    "Italian": "àèùòéì",
    "Swedish": "äåöé",
    "Danish": "åøæé",
    "Icelandic": "ðáíþóæöúéý",
    "mixed Western": "éáãüçíóäöñèêàúßõâôåøëæ",
    "Polish": "łęążóśćńź",
    "Czech": "íáěéřžýčšůúňťďó",
    "Slovak": "áíýčžšúéťľňôóďä",
    "Hungarian": "éáöóőíüúű",
    "Croatian": "čšžćđ",
    "Romanian": "ăşîţâ",
    "Turkish": "ıüşçğöİâ",
    "Lithuanian": "ėšųįžąūčę",
    "Latvian": "āīēšūņļžķģč",
    "Estonian": "äõüöšž",
    "Russian": "оеаинтсрвлкмдпуяыьгзбчйхжшюцщэфъё",
    "Ukrainian": "оаниівтерсклудмпязьгбчхйжюцшєїщфґ",
    "Greek": "αοιετνρσκπμηυλςίόάέγδωήύχθφώβξζψϊ",
    "Hebrew": "יוהלארתבמשנםעדחקכפסןגטצזךףץ",
    "Arabic": "اليمونرتبةعدسفهكقأحجشطصىخإضزثذغئءظؤآ،",
    "Thai": "านรอกเ่งม้ยัลวดทีสติะปบคหแพขจไใชืุู์็โำึถศณธษซผญภฟฐๆฉฝฎฮฏฤฒฆฬฑ๊๋ฯ",
    "Chinese": "的，。一是不了在有人这中大为上个我以要他时来用们到地出就分对可也你能下子后方多家小店市路号请",
    "traditional Chinese": "的，。一是不了在有人這中大為上個我以要他時來用們到地出就分對可也你能下子後方多家小店市路號請",
    "Japanese": "のいにしたとてはー、。るなでかがをまンすっれもらりうこくさおスルト日本人大年中店田山東京市",
    "Korean": "이다의는에을하가고지로서한기은사리도를시자대어수인요나아주있일정으해구니전부보상동장세제문스습",
}

# Common CJK characters, as ranges of lead bytes in each national encoding standard.
_COMMON_CHAR_RANGES = {
    "Chinese": ("gb2312", [0xA3, *range(0xB0, 0xD8)]),
    "traditional Chinese": ("big5", range(0xA4, 0xC6)),
    "Japanese": ("euc_jp", [0xA4, 0xA5, *range(0xB0, 0xD0)]),
    "Korean": ("euc_kr", range(0xB0, 0xC9)),
}

_WESTERN_LANGUAGES = (
    "Portuguese",
    "Spanish",
    "French",
    "German",
    "Italian",
    "Swedish",
    "Danish",
    "Icelandic",
    "mixed Western",
)
_CENTRAL_EUROPEAN_LANGUAGES = (
    "Polish",
    "Czech",
    "Slovak",
    "Hungarian",
    "Croatian",
    "Romanian",
)
_CYRILLIC_LANGUAGES = ("Russian", "Ukrainian")

# Charset names supported by both Java and Python, in order of preference for breaking ties.
CODE_PAGES = {
    **dict.fromkeys(
        [
            "ISO-8859-1",
            "windows-1252",
            "ISO-8859-15",
            "cp850",
            "cp437",
            "cp860",
            "MacRoman",
        ],
        _WESTERN_LANGUAGES,
    ),
    **dict.fromkeys(
        ["windows-1250", "ISO-8859-2", "cp852"], _CENTRAL_EUROPEAN_LANGUAGES
    ),
    "windows-1254": ("Turkish",),
    "windows-1257": ("Lithuanian", "Latvian", "Estonian"),
    **dict.fromkeys(
        ["windows-1251", "KOI8-R", "cp866", "ISO-8859-5"], _CYRILLIC_LANGUAGES
    ),
    **dict.fromkeys(["windows-1253", "ISO-8859-7"], ("Greek",)),
    "windows-1255": ("Hebrew",),
    "windows-1256": ("Arabic",),
    "cp874": ("Thai",),
    "GBK": ("Chinese",),
    "Big5": ("traditional Chinese",),
    **dict.fromkeys(["Shift_JIS", "EUC-JP"], ("Japanese",)),
    "EUC-KR": ("Korean",),
}

# Frequency ratios of a language's rarest letter to its most common one, and of uppercase to lowercase.
_RAREST_LETTER_RATIO = 0.03
_UPPERCASE_RATIO = 0.3
_KANA_PROBABILITY = 2e-3


@cache
def letter_chances(language: str) -> dict[str, float]:
    """Estimate the probability of each non-ASCII letter in a language, including uppercase. It decays with rank."""
    letters = LANGUAGES[language]
    weights = {
        letter: _RAREST_LETTER_RATIO ** (rank / len(letters))
        for rank, letter in enumerate(letters)
    }
    total_weight = sum(weights.values()) * (2 if language in _COMMON_CHAR_RANGES else 1)
    letter_probs = {letter: weight / total_weight for letter, weight in weights.items()}
    uppercase_probs = {
        letter.upper(): prob * _UPPERCASE_RATIO
        for letter, prob in reversed(letter_probs.items())
    }
    codec, lead_bytes = _COMMON_CHAR_RANGES.get(language, ("ascii", ()))
    decoded_pairs = (
        bytes([lead, trail]).decode(codec, "replace")
        for lead in lead_bytes
        for trail in range(0x40, 0xFF)
    )
    common_chars = [
        letter for letter in decoded_pairs if "\N{REPLACEMENT CHARACTER}" not in letter
    ]
    fallback_probs = {
        letter: _KANA_PROBABILITY if "ぁ" <= letter <= "ヶ" else 0.5 / len(common_chars)
        for letter in common_chars
    }
    return fallback_probs | uppercase_probs | letter_probs
