-- uses: latest_fetches
SELECT url, processed AS previously_processed FROM latest_fetches
