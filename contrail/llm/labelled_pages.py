"""Small pages written for training the main-text model. ``data-label`` marks an element,
and all below it until another mark, as main text (``text``) or as anything else
(``rest``). All pages and names are made up."""

PAGES = [
    """<html data-label="rest"><head><title>Rivers</title><style>p{}</style><script>go()</script></head><body>
    <nav><ul><li><a href="/">Home</a></li><li><a href="/a">About</a></li><li><a href="/c">Contact</a></li></ul></nav>
    <div class="ad">Buy boots today.</div>
    <article data-label="text"><h1>How rivers move</h1><p>A river moves its bed over the years. Floods take soil from
    one bank and leave it on the other.</p><p>Where the land is flat, <b>bends grow</b> until the river cuts through.</p>
    <ul><li>Slow water drops sand.</li><li>Fast water takes it away.</li></ul><p>Short note.</p></article>
    <footer>&copy; River House. All rights reserved.</footer></body></html>""",
    """<html data-label="rest"><body><header><div class="logo">Daily Hill</div><a href="/x">Sign in</a></header>
    <div class="menu"><a href="/n">News</a> <a href="/s">Sport</a> <a href="/w">Weather</a></div>
    <main data-label="text"><h1>Bakers open early</h1><h2>Bread before dawn</h2><p>The town's bakers now start at three in
    the morning, and their first loaves are gone by six.</p><blockquote>We sell out every day, one of them said.</blockquote>
    <p>More shops will follow <a href="/b">in the spring</a>, as the council hopes.</p>
    <div data-label="rest" class="ad banner">Cheap ovens here!</div>
    <table><tr><th>Shop</th><th>Opens</th></tr><tr><td>Mill Lane</td><td>six</td></tr></table></main>
    <aside><h3>Related</h3><p><a href="/r">Why bread rises</a></p><p>Read this next, it is good.</p></aside>
    <section class="comments"><h3>Comments</h3><div class="comment"><p>I love fresh bread in the morning, thank you.</p></div>
    <div class="comment"><p>Too early for me!</p></div></section><footer><p>Imprint and terms of use apply.</p></footer></body></html>""",
    """<html data-label="rest"><body><div id="cookie-notice"><p>We use cookies to make this site better for you.</p>
    <button>Accept</button></div><div id="sidebar"><h4>Popular</h4><ul><li><a href="/1">One</a></li><li><a href="/2">Two</a>
    </li></ul><p>Follow us for more of this.</p></div><div id="content" data-label="text"><h1>Growing beans</h1><p>Beans want
    warm soil. Put them in the ground in May, two fingers deep, and water them well.</p><p>Pick them young.</p><pre>row one,
    row two</pre><figure><img src="b.png"><figcaption>Beans in June</figcaption></figure></div><form><label>Mail</label>
    <input><p>Get our letter every week.</p><button>Send</button></form><div class="footer">Beans and Sons, since long ago.</div></body></html>""",
    """<html data-label="rest"><body><div class="header"><h2>The Night Sky</h2><p>A journal of stars.</p></div>
    <div class="post" data-label="text"><h2>A comet returns</h2><div><p>After seventy years the comet is back. It can be seen
    low in the west for an hour after sunset, if the air is clear.</p></div><div>Take field glasses and find a dark place.</div>
    <div data-label="rest" class="share"><a href="/f">Share</a> <a href="/t">Send</a></div></div>
    <div id="comments"><ol><li><p>Saw it last night from the hill, it was lovely.</p></li></ol><form><textarea></textarea></form></div>
    <div class="related"><a href="/k">Moons</a><a href="/l">Suns</a></div><div class="copyright">Sky Press</div></body></html>""",
    """<html data-label="rest"><body><nav class="breadcrumb"><a href="/">Start</a><span>Law</span></nav>
    <article data-label="text"><header data-label="rest"><span class="date">Monday</span></header><h1>New rule for bikes</h1>
    <p>Bikes may now turn right at red lights where a sign allows it.<br>Riders must stop first.</p><section><h2>Why</h2>
    <p>Cities found fewer accidents where this was tried.</p></section><aside data-label="rest"><p>See also our page on helmets.</p>
    </aside><section data-label="rest" class="reader-comments"><p>This was overdue, I ride here every day.</p></section></article>
    <div class="newsletter"><p>Join ten thousand readers.</p></div><div class="sponsored"><p>A fine bike for a fine price.</p></div>
    </body></html>""",
    """<html data-label="rest"><body><p data-label="text">A page may have no frame at all, only a few lines of plain text like
    these.</p><p data-label="text">They are its main text.</p></body></html>""",
]
