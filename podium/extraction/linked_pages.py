"""Resolve links from parent rows to saved pages with a join, which scales to any number of pages."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from podium.extraction import fetches
from podium.functions import markup


def extract_linked_sections(
    site_pages: DataFrame, links: DataFrame, sections: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the columns of ``links`` plus (section, rows) for each requested section of the linked pages.

    ``links`` must be unique on (site, page_path). ``sections`` maps each heading to the cell fields to
    parse from its table. Pages that are not in ``links`` are never parsed.
    """
    # Deduplication leaves the pages sorted by the join key, so a sort-merge join avoids reshuffling the HTML.
    pages = fetches.get_latest_successful_fetches(site_pages).join(
        links.hint("merge"), list(fetches.PAGE_KEY)
    )
    return pages.select(
        *links.columns,
        inline(markup.parse_section_tables(markup.get_batched_html(pages), sections))
    )
