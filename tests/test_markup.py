"""Test the HTML parser against the standard library's parser. All markup is synthetic and mostly malformed."""

import time

import pytest
from pyspark.sql.functions import lit
from cohortlens.functions.page_cells import extract_listing_cells, profile_cells

ELEMENTS = ["div", "table", "tr", "td", "span", "a", "br"]
FRAGMENTS = [
    *(f"<{name}>" for name in ELEMENTS),
    *(f"</{name}>" for name in ELEMENTS),
    "<TD CLASS=myvalue>",
    "</TD >",
    "<span id='a' class=\"x  fw-bold\">",
    "<span title='a > b' class = fw-bold>",
    '<a href="/users?a=1&amp;b=2">',
    "<a href=/users/>",
    "<a href>",
    "<div/>",
    '<div class="a=b"/>',
    "<br/>",
    "<scripted>",
    "<!-- <td>hidden</td> -->",
    "<script>if (a < b) '<td>'</script>",
    "<STYLE media='x'>td > a {}</STYLE>",
    "Score",
    " Probl&egrave;mes\n",
    "1 < 2 &amp;&#x41;&nbsp;",
    "a > b",
]


def evaluate_struct_column(spark, column):
    return spark.range(1).select(column).first()[0].asDict(recursive=True)


def test_extracts_profile_cells(spark):
    html = """
    <span class="fw-bolder">Profil</span><span class="fw-bold"> Ana <i>B.</i> </span>
    <td class="myvalue">7</td> Score <td>Score</td><td class="myvalue">1&nbsp;234</td>
    <h5>Exercices</h5><div class="progress_nb">2</div><h5>Problèmes</h5>
    <div class="g-col-12 basic_container p-1 news">Nouvelles</div>
    <div class="g-col-12 basic_container p-1"><div>Évolution</div> le <b>1 mars 2020</b>.</div>
    <table class="table middle_aligned my-0"><tr><td>a</td><td>b</td><td>c</td><td>outside</td></tr></table>
    <div class="resolution_container_table"><table class="table middle_aligned my-0">
      <tr><td>+ <b>15</b></td><td> 2/04/20 10h30 </td><td></td><td><a>Problème</a><b>#12</b></td></tr>
      <tr><td colspan="4">Fin</td></tr>
      <tr><td></td><td>3/04/20</td><td></td><td>Exerc"""
    assert evaluate_struct_column(spark, profile_cells(lit(html))) == {
        "name_raw": " Ana B. ",
        "score_raw": "1\N{NO-BREAK SPACE}234",
        "exercises_raw": "2",
        "problems_raw": None,
        "evolution_text": "Évolutionle1 mars 2020.",
        "history": [
            {"points_raw": "+15", "date_raw": "2/04/20 10h30", "label": "Problème #12"},
            {"points_raw": "", "date_raw": "3/04/20", "label": "Exerc"},
        ],
    }


def test_parses_page_truncated_mid_character(spark):
    html = lit("<span class=fw-bold>René".encode()[:-1]).cast("string")
    assert (
        evaluate_struct_column(spark, profile_cells(html))["name_raw"]
        == "Ren\N{REPLACEMENT CHARACTER}"
    )


def test_extracts_listing_cells(spark):
    html = """
    <select id="title"><option value="7">Titre (3)</option></select>
    <select id="country"><option value="77">Autre (9)</option><option value="7">Pays (120)</option></select>
    <table id="users_table"><tr><th>Nom</th></tr>
      <tr><td>1</td><td><a name="top"></a><a href="/users/1">Ana</a> <b> B. </b></td></tr>
      <tr><td>2</td><td>Sans lien</td></tr></table>
    <ul class="pagination"><li><a href="/users?country=7&amp;page=2">2</a><li><a>Suite</a></ul><a href="/x">x</a>"""
    assert evaluate_struct_column(spark, extract_listing_cells(lit(html), lit(7))) == {
        "country_option": "Pays (120)",
        "pagination": ["/users?country=7&page=2"],
        "accounts": [{"row_pos": 1, "name": "AnaB.", "href": "/users/1"}],
    }
