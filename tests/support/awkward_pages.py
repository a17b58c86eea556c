"""A fetch log covering crawl and parsing edge cases. The sites, names and malformed markup are synthetic."""

from datetime import datetime, timedelta, timezone

SITE = "https://a.example"
OTHER_SITE = "https://b.example"
BROKEN_SITE = "https://c.example"

SPORTS_HTML = """<!-- <table><tr><td>draft</td></tr></table> --><script>x = "<table><tr><td>none";</script>
<TABLE><THEAD><TR><TH>Code<TH>Name<TH>Sport<TH>Season<TH>Status<TBODY>
<tr><td> RUN <td>Run &amp; Jump<td><a href='/sport_groups/AT1'>Athletics</a><td>Summer<td><span class="i i-ok"></span>
<tr><td>SKI<td>&nbsp;Ski<td><a href="/sport_groups/sk/old">Skiing</a><td><td><span class="i-ok-sign"></span>
<tr><td>ROW<td>Rowing<td><a name=top>Boats</a> <a href="/sport_groups/BO">2</a><td>Summer<td><span></span>
<tr><td>RUN<td>Running<td><a href="/sport_groups/AT
">Athletics</a><td>Summer<td><span class="i-"></span>
<tr><td>BOB<tr></tr></TABLE><table><tr><th>Second<tr><td>ignored</table>"""

COUNTRIES_HTML = """<table><tr><th>Code</th><th>Country</th><th>Competed</th></tr>
<tr><td>URS</td><td><img src="/images/flags/URS.png"> Old Rusland</td><td><span class=ok></span></td></tr>
<tr><td>urs<td>Lower<tr><td>EUN<tr><td>ROC<tr><td>SAA<tr><td>GDR<tr><td>FRG<tr><td>BOH<tr><td>TCH<tr><td>ANZ
<tr><td>USA<td>Unitaria<td><span class="i-remove"></span><tr></table>
<h2>Legend</h2><table><tr><th colspan=2>Sign<th></th><th rowspan=2>Tall</tr>
<tr><td rowspan=9>*<td colspan="x">a<td>b<td>wide<tr><td colspan=2 rowspan=2>block<tr><td>c<tr></table>"""

EDITIONS_HTML = """<h2>Summer</h2><table><tr><th>#<th>Year<th>City<th>Host<th>Opened<th>Competition<th> </th>
<tr><td><a href="/editions/1">I</a><td>2000<td>A<td><img src="/images/flags/USA.png"><td>1<td>1 – 9 May<td>
<tr><td><a href="/editions/1">I</a><td>2000<td>A<td><img src="/images/flags/x1.png"><td>1<td>again<td>Twice
<tr><td><a href="/editions/2">II</a><td>2004*<td>B<td><td>2<td>2 – 8 May
<tr><td><a href="/editions/3">III</a><td>2008<td>C<td><td><td>&mdash;<td>Not held
<tr><td><a href="/editions/4/draft">IV</a><td>99999999999<td>D<td><td><td>soon<tr><td>V<td>2016</table>
<h2>Winter</h2><table><tr><th>#<th>Competition<th>Year<th>Host
<tr><td><a href="/editions/005">I</a><td>January<td>2002<tr><td><a href="/editions/6">II</a><td>March<td>2006
<tr><td><a href="/editions/7">III</a><td><td>2010</table>
<table><tr><th>#<th>Competition<tr><td><a href="/editions/8">other</a><td>June</table>"""

EDITION_1_HTML = """<div><h2> <b>Facts</b></h2><p>Unclosed paragraph<table>
<tr><th>Participants<td>1,204 from
<b>31</b> countries<tr><td>Participants<td>7 from 7 countries
<tr><td>Medal events<td>99999999999999999999 in 2 disciplines</table></div>
<h2>Medal Disciplines</h2><div><table><tr><td><a href="/not/SIBLING">no</a></table></div>
<table><tr><th><a href="/x/HEAD">no</a><td><a href="/editions/1/sports/RUN">Run</a> <a href="RUN">again</a>
<td><a href="/editions/1/sports/SKI#top">Ski</a><a href="/editions/1/sports/">none</a><a>bare</a>
<table><tr><td><a href="/editions/1/sports/ROW?x=1&amp;y=/ROW">nested</a></table></table>
<h2>Medal table</h2><h2>Venues</h2><table><tr><th colspan=2>NOC<th>G<th>S<th>B<th>T
<tr><td>Unitaria<td>USA<td>2<td> 01 <td>-1<td>3 <small>*</small><tr><td>Aland<td>AAA<td>٣<tr><td>Short</table>"""

EDITION_2_HTML = """<section><h2>Facts</h2></section><table><tr><td>Participants<td>5 from 5 countries</table>
<h2>Medal Disciplines</h2><table><td><a href="/editions/2/sports/RUN">Run</a></table>
<h2>MEDAL TABLE (provisional)</h2><table><tr><th>NOC<tr><td>Unitaria<td>USA</table>"""

EDITION_5_HTML = """<h2>Facts</h2><table><tr><td>Participants<td>about 300 from 9 countries<tr><td>Medal events</table>
<h2>Medal Disciplines</h2><table></table><h2>Medal table</h2><table></table>"""

RUNNING_HTML = """<h2>Events</h2><table><tr><th>Event<th>Date
<tr><td><a href="/results/11">Sprint, 100 m,\tMen</a> <small>new</small><td rowspan=2>Day 1
<tr><td><a href="/results/12b">Relay</a><tr><td>Walk,<tr><tr><td colspan=2>4 events</table>
<!-- <h2>Medals</h2><table><tr><td>draft</td></tr></table> -->
<h2>Medals</h2><table><tr><th>Event<th colspan=2>Gold<th colspan=2>Silver<th colspan=2>Bronze
<tr><td><a title="a > b" href="/results/11">Sprint, Men</a> (final)
<td><a href="/athletes/1">Ana Lee</a><br> <a href="/athletes/2">Bo Ray</a><td>USA<br>AAA
<td>&mdash;<td>BBB<td>Cy Fox<td>—
<tr><td><a href="/results/12b">Relay</a><td>A<br>B<br>C<td>USA<br>\n<br>AAA<td>D<td><td><td>AAA
<tr><td>No link<td>Di Oak<td><img src="/images/flags/AAA.png">AAA<br>USA<td>&nbsp;</table>
<h2>Medals</h2><table><tr><th>Second<tr><td>x<td>Nobody<td>USA</table>
<h2>Medal table</h2><table><tr><th>NOC<tr><td>Unitaria<td>USA<td>3<td>0<td>0<td>3<tr><td>Aland<td>AAA<td>n/a</table>"""

NEWS_HTML = """<A HREF='/news/{older}#more'>Older <i>news</i></A><a href="//cdn.example/x">cdn</a><a href>self</a>
<a href="https://p.example/">partner<a href="mailto:x">mail</a><a name="end"></a><a href="/news/1?page=2">first</a>"""


def build_fetch_log():
    corrected_html = RUNNING_HTML.replace("Cy Fox", "Cy Foxe").replace(
        "A<br>B<br>C", "A<br>B<br>A"
    )
    fetches = [
        (SITE, "/sports", 1, 200, "<table><tr><th>Old<tr><td>OLD</table>"),
        (SITE, "/sports", 1, 200, SPORTS_HTML),
        (SITE, "/sports", 2, 503, "<table><tr><th>Error<tr><td>ERR</table>"),
        (SITE, "/countries", 3, 200, COUNTRIES_HTML + '<a href="/news/1">News</a>'),
        (SITE, "/countries", 1, 200, ""),
        (SITE, "/editions", 1, 200, EDITIONS_HTML + '<a href="/news/1">News</a>'),
        (SITE, "/editions", 2, 200, None),
        (SITE, "/editions/1", 1, 200, EDITION_1_HTML),
        (SITE, "/editions/2", 1, 200, EDITION_2_HTML),
        (SITE, "/editions/3", 1, 200, EDITION_1_HTML),
        (SITE, "/editions/5", 1, 200, EDITION_5_HTML),
        (SITE, "/editions/6", 2, None, None),
        (SITE, "/editions/6", 1, 404, "Not found"),
        (SITE, "/editions/1/sports/RUN", 4, 200, RUNNING_HTML),
        (SITE, "/editions/1/sports/RUN", 1, 200, corrected_html),
        (
            SITE,
            "/editions/1/sports/RUN",
            2,
            200,
            corrected_html.replace("<td>", "<TD>"),
        ),
        (SITE, "/editions/1/sports/RUN", 3, 200, ""),
        (SITE, "/editions/1/sports/RUN", 4, 200, RUNNING_HTML),
        (SITE, "/editions/1/sports/ROW", 2, 200, "<h2>Medals</h2><p>Withdrawn"),
        (SITE, "/editions/1/sports/ROW", 1, 200, RUNNING_HTML),
        (SITE, "/editions/2/sports/RUN", 1, 200, corrected_html),
        (SITE, "/editions/2/sports/RUN", 2, 429, RUNNING_HTML),
        (SITE, "/editions/3/sports/RUN", 1, 200, RUNNING_HTML),
        (SITE, "/editions/1/sports/RUN/print", 1, 200, RUNNING_HTML),
        *(
            (SITE, f"/news/{page_no}", 1, 200, NEWS_HTML.format(older=page_no + 1))
            for page_no in (1, 2, 3, 5)
        ),
        (OTHER_SITE, "/editions", 1, 200, EDITIONS_HTML.replace("2004*", "2004")),
        (OTHER_SITE, "/editions/2", 1, 200, EDITION_2_HTML),
        (
            OTHER_SITE,
            "/editions/2/sports/RUN",
            1,
            200,
            RUNNING_HTML.replace("AAA", "ZZZ"),
        ),
        (OTHER_SITE, "/news/4", 1, 200, NEWS_HTML.format(older=5)),
        (BROKEN_SITE, "/editions", 1, 500, None),
    ]
    start = datetime(2026, 3, 1, tzinfo=timezone.utc)
    return [
        (fetch_id, site, path, start + timedelta(days=day), status, html)
        for fetch_id, (site, path, day, status, html) in enumerate(fetches, 1)
    ]
