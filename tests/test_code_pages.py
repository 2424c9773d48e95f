from dailylake.functions.languages import CODE_PAGES
from dailylake.plans.code_pages import guess_code_pages, with_known_code_pages
from dailylake.queries import files
from dailylake.sources.csv_files import with_text
from dailylake.sources.inbox import filter_table_files
from tests import plain_csv
from tests.helpers import assert_same_rows, get_final_plan, inbox, make_upload

# Synthetic store names, mapped to the code pages used to encode them.
ENCODINGS_BY_TEXT = {
    "Pão de Açúcar, São João, Café Três Irmãos, Balcão": [
        "ISO-8859-1",
        "cp850",
        "cp860",
        "MacRoman",
    ],
    "“Promoção” de verão – 5 € no cartão": ["windows-1252"],
    "Crêperie du Cœur, Œufs à 5 €, Bœuf braisé": ["ISO-8859-15"],
    "Bäckerei Müller, Große Straße, Köln": ["ISO-8859-1", "cp850", "cp437"],
    "Piekarnia Łódź, Świeże pieczywo, Żółta łąka": [
        "windows-1250",
        "ISO-8859-2",
        "cp852",
    ],
    "Şişli Fırını, Öğle yemeği": ["windows-1254"],
    "Kepyklėlė prie ežero, šviežių pyragų pristatymas į namus": ["windows-1257"],
    "Rīgas maiznīca, piegāde uz mājām": ["windows-1257"],
    "Пекарня на Тверской, Доставка обедов, Москва": [
        "windows-1251",
        "KOI8-R",
        "cp866",
        "ISO-8859-5",
    ],
    "Φούρνος της γειτονιάς, Άρτος, Αθήνα, Παράδοση": ["windows-1253", "ISO-8859-7"],
    "מאפיית השכונה, משלוח עד הבית, תל אביב": ["windows-1255"],
    "مخبز المدينة, توصيل إلى المنزل, القاهرة": ["windows-1256"],
    "ร้านขนมปังสดใหม่, ส่งถึงบ้านทุกวัน": ["cp874"],
    "北京烤鸭饭馆, 免费送货上门, 欢迎光临": ["GBK"],
    "台北牛肉麵店, 免費外送到家, 歡迎光臨": ["Big5"],
    "さくらベーカリー, 東京のおいしいパン": ["Shift_JIS", "EUC-JP"],
    "서울 빵집, 신선한 빵을 집으로 배달해 드립니다": ["EUC-KR"],
}


def test_text_round_trips_through_every_code_page(spark):
    cases = [
        (f"name\n{names}\n", codec)
        for names, codecs in ENCODINGS_BY_TEXT.items()
        for codec in codecs
    ]
    assert {codec for _, codec in cases} == set(CODE_PAGES)
    cases += [
        ("name\nCafé São José, Conceição\n", "utf-8"),
        ("name\nPraça\n", "utf-16"),
        ("", "ascii"),
    ]
    uploads = [
        make_upload(file_id, "stores.csv", text.encode(codec))
        for file_id, (text, codec) in enumerate(cases)
    ]
    decoded_df = guess_code_pages(inbox(spark, uploads)).select(
        "file_id", "guessed", "text"
    )
    expected = [
        (file_id, not codec.startswith(("utf", "ascii")), text)
        for file_id, (text, codec) in enumerate(cases)
    ]
    assert_same_rows(decoded_df, expected)


def test_detection_is_low_confidence_when_no_language_matches(spark):
    # Synthetic bytes that are not text in any language.
    noise = b"name\n" + bytes(range(0x80, 0x100, 3))
    uploads = [
        make_upload(1, "a.csv", noise),
        make_upload(2, "a.csv", "name\nДоставка обедов по Москве".encode("cp866")),
    ]
    assert_same_rows(
        guess_code_pages(inbox(spark, uploads)).select("file_id", "doubtful"),
        [(1, True), (2, False)],
    )


def test_known_code_page_applies_only_to_legacy_files_of_its_table(spark):
    legacy_bytes = "Pão".encode("cp850")
    inbox_df = inbox(
        spark,
        [
            make_upload(1, "stores.csv", legacy_bytes),
            make_upload(2, "stores.csv", "Pão"),
            make_upload(3, "x.csv", legacy_bytes),
        ],
    )
    decoded_df = with_text(
        with_known_code_pages(filter_table_files(inbox_df), {"stores": "cp850"})
    )
    decoded_df = decoded_df.select("file_id", "encoding", "text")
    assert_same_rows(
        decoded_df, [(1, "cp850", "Pão"), (2, "UTF-8", "Pão"), (3, "ISO-8859-1", "PÆo")]
    )
    assert "Python" not in get_final_plan(decoded_df)


def test_detection_preserves_latin_1_text_without_control_codes(spark, data_dir):
    text_by_file_id = dict(
        files.guess_legacy_encodings(spark, data_dir)
        .select("file_id", "text")
        .collect()
    )
    reference_files = plain_csv.read_table_files(data_dir)
    assert len(text_by_file_id) == len(reference_files)
    for file in reference_files:
        has_control_codes = any("\x80" <= char <= "\x9f" for char in file.text or "")
        assert (text_by_file_id[file.file_id] == file.text) != has_control_codes
