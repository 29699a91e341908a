SELECT reparto,
  count(*) FILTER (WHERE valutazione_stipendio = 'Sopra Media')::BIGINT AS sopra_media,
  count(*) FILTER (WHERE valutazione_stipendio = 'Nella Media')::BIGINT AS nella_media,
  count(*) FILTER (WHERE valutazione_stipendio = 'Sotto Media')::BIGINT AS sotto_media
FROM ({clean_employees}) GROUP BY reparto
