"""Every job of the library by name, with its SQL statement where one states the result.

Used by the command line (``python -m tidewater``) and the tests.
"""

from __future__ import annotations

from tidewater.plans import (accounts, cars, devices, documents, events, graphs, logs, ml, music, payments,
                             streams, tpch, weblogs)

# name -> (job(spark, root) -> DataFrame, DuckDB statement or None)
JOBS = {
    # payments
    "txn_dedup": (payments.txn_dedup, payments.DEDUPLICATED_TRANSACTIONS_SQL),
    "spend_report": (payments.spend_report, payments.HOURLY_SPEND_PER_ACCOUNT_SQL),
    "hourly_txn_stats": (payments.hourly_txn_stats, payments.HOURLY_TXN_STATS_SQL),
    "account_hop_windows": (payments.account_hop_windows, payments.ACCOUNT_HOP_WINDOWS_SQL),
    "spend_grouping_sets": (payments.spend_grouping_sets, payments.SPEND_GROUPING_SETS_SQL),
    "stream_union_filter": (payments.stream_union_filter, payments.UNION_OF_FILTERED_PAYMENTS_SQL),
    "above_average_txns": (payments.above_average_txns, payments.ABOVE_AVERAGE_TXNS_SQL),
    "largest_txn_per_account": (payments.largest_txn_per_account, payments.LARGEST_TXN_PER_ACCOUNT_SQL),
    "account_spend_ranks": (payments.account_spend_ranks, payments.ACCOUNT_SPEND_RANKS_SQL),
    "top_merchants_per_channel": (payments.top_merchants_per_channel, payments.TOP_MERCHANTS_PER_CHANNEL_SQL),
    "hourly_top_accounts": (payments.hourly_top_accounts, payments.HOURLY_TOP_ACCOUNTS_SQL),
    "running_totals": (payments.running_totals, payments.RUNNING_TOTALS_SQL),
    "txn_gaps": (payments.txn_gaps, payments.TXN_GAPS_SQL),
    "account_ttl_counts": (payments.account_ttl_counts, payments.ACCOUNT_TTL_COUNTS_SQL),
    "fraud_alerts": (payments.fraud_alerts, payments.FRAUD_ALERTS_SQL),
    "rolling_hour_spend": (payments.rolling_hour_spend, payments.ROLLING_HOUR_SPEND_SQL),
    "txn_sequence_numbers": (payments.txn_sequence_numbers, payments.TXN_SEQUENCE_NUMBERS_SQL),
    "late_txn_side_output": (payments.late_txn_side_output, payments.LATE_TXN_SIDE_OUTPUT_SQL),
    "txn_sample_fixed": (payments.txn_sample_fixed, None),
    "column_summary_txns": (payments.column_summary_txns, payments.COLUMN_SUMMARY_TXNS_SQL),
    "table_checksum": (payments.table_checksum_txns, None),
    "partitioned_txn_export": (payments.partitioned_txn_export, payments.PARTITIONED_TXN_EXPORT_SQL),
    "dynamic_gap_sessions": (payments.dynamic_gap_sessions, payments.DYNAMIC_GAP_SESSIONS_SQL),
    "allowed_lateness_refires": (payments.allowed_lateness_refires, payments.ALLOWED_LATENESS_REFIRES_SQL),
    # accounts
    "account_snapshot": (accounts.account_snapshot, accounts.ACCOUNT_SNAPSHOT_SQL),
    "account_versions": (accounts.account_versions, accounts.ACCOUNT_VERSIONS_SQL),
    "account_tier_counts": (accounts.account_tier_counts, accounts.ACCOUNT_TIER_COUNTS_SQL),
    "orphan_transactions": (accounts.orphan_transactions, accounts.ORPHAN_TRANSACTIONS_SQL),
    "account_activity_full_join": (accounts.account_activity_full_join, accounts.ACCOUNT_ACTIVITY_FULL_JOIN_SQL),
    "txn_account_lookup": (accounts.txn_account_lookup, accounts.TXN_ACCOUNT_LOOKUP_SQL),
    "txn_account_asof": (accounts.txn_account_asof, accounts.TXN_ACCOUNT_ASOF_SQL),
    "interval_join_profile_change": (accounts.interval_join_profile_change,
                                     accounts.INTERVAL_JOIN_PROFILE_CHANGE_SQL),
    "window_join_txn_changes": (accounts.window_join_txn_changes, accounts.WINDOW_JOIN_TXN_CHANGES_SQL),
    "txn_fx_asof": (accounts.txn_fx_asof, accounts.TXN_FX_ASOF_SQL),
    "credit_limit_breaches": (accounts.credit_limit_breaches, accounts.CREDIT_LIMIT_BREACHES_SQL),
    "running_balance_bootstrap": (streams.running_balance_bootstrap, accounts.RUNNING_BALANCE_SQL),
    "account_jdbc_upsert": (accounts.account_jdbc_upsert, accounts.ACCOUNT_JDBC_UPSERT_SQL),
    "async_account_enrichment": (accounts.async_account_enrichment, accounts.ASYNC_ACCOUNT_ENRICHMENT_SQL),
    "spend_report_upsert": (streams.spend_report_upsert, payments.HOURLY_SPEND_PER_ACCOUNT_SQL),
    "purchase_attribution": (events.purchase_attribution, events.PURCHASE_ATTRIBUTION_SQL),
    "reading_anomaly_scores": (cars.reading_anomaly_scores, cars.READING_ANOMALY_SCORES_SQL),
    "stop_and_go_alerts": (cars.stop_and_go_alerts, None),
    "split_payment_alerts": (payments.split_payment_alerts, None),
    "strongly_connected_components": (graphs.strongly_connected_components, graphs.STRONGLY_CONNECTED_COMPONENTS_SQL),
    "account_week_diff": (accounts.account_week_diff, accounts.ACCOUNT_WEEK_DIFF_SQL),
    "search_terms": (weblogs.search_terms, None),
    "payment_authorizations": (streams.payment_authorizations, None),
    "brand_sales_swings": (tpch.brand_sales_swings, tpch.BRAND_SALES_SWINGS_SQL),
    "car_speed_by_minute": (cars.car_speed_by_minute, cars.CAR_SPEED_BY_MINUTE_SQL),
    "log_message_templates": (logs.log_message_templates, logs.LOG_MESSAGE_TEMPLATES_SQL),
    "refund_allocation": (payments.refund_allocation, None),
    "song_recommendations": (music.song_recommendations, music.SONG_RECOMMENDATIONS_SQL),
    "spend_by_current_tier": (streams.spend_by_current_tier, streams.SPEND_BY_CURRENT_TIER_SQL),
    "saved_state_read": (streams.saved_state_read, streams.SAVED_STATE_SQL),
    "processing_time_window_counts": (streams.processing_time_window_counts, None),
    "alerts_to_topic": (streams.alerts_to_topic, None),
    # devices
    "state_machine_alerts": (devices.state_machine_alerts, devices.STATE_MACHINE_ALERTS_SQL),
    "invalid_transition_matrix": (devices.invalid_transition_matrix, devices.INVALID_TRANSITION_MATRIX_SQL),
    "device_idle_alerts": (devices.device_idle_alerts, devices.DEVICE_IDLE_ALERTS_SQL),
    # cars
    "car_trip_sessions": (cars.car_trip_sessions, cars.CAR_TRIP_SESSIONS_SQL),
    "car_count_windows": (cars.car_count_windows, cars.CAR_COUNT_WINDOWS_SQL),
    "car_running_max_speed": (cars.car_running_max_speed, cars.CAR_RUNNING_MAX_SPEED_SQL),
    "latest_car_reading": (cars.latest_car_reading, cars.LATEST_CAR_READING_SQL),
    "fuel_regression": (cars.fuel_regression, cars.FUEL_REGRESSION_SQL),
    "top_speed_windowing": (cars.top_speed_windowing, None),
    "incremental_learning": (ml.incremental_learning, None),
    # graphs
    "dangling_links": (graphs.dangling_links, graphs.DANGLING_LINKS_SQL),
    "node_degrees": (graphs.node_degrees, graphs.NODE_DEGREES_SQL),
    "graph_metrics": (graphs.graph_metrics, graphs.GRAPH_METRICS_SQL),
    "simplified_links": (graphs.simplified_links, graphs.SIMPLIFIED_LINKS_SQL),
    "max_degree_subgraph": (graphs.max_degree_subgraph, graphs.MAX_DEGREE_SUBGRAPH_SQL),
    "mutual_links": (graphs.mutual_links, graphs.MUTUAL_LINKS_SQL),
    "one_way_links": (graphs.one_way_links, graphs.ONE_WAY_LINKS_SQL),
    "graph_summary": (graphs.graph_summary, graphs.GRAPH_SUMMARY_SQL),
    "triangles": (graphs.triangles, graphs.TRIANGLES_SQL),
    "clustering_coefficients": (graphs.clustering_coefficients, graphs.CLUSTERING_COEFFICIENTS_SQL),
    "jaccard_index": (graphs.jaccard_index, graphs.JACCARD_INDEX_SQL),
    "adamic_adar": (graphs.adamic_adar, graphs.ADAMIC_ADAR_SQL),
    "triadic_census": (graphs.triadic_census, None),
    "transitive_closure": (graphs.transitive_closure, graphs.TRANSITIVE_CLOSURE_SQL),
    "connected_components": (graphs.connected_components, None),
    "shortest_paths": (graphs.shortest_paths, None),
    "incremental_sssp": (graphs.incremental_sssp, None),
    "pagerank": (graphs.pagerank, None),
    "hits_scores": (graphs.hits_scores, None),
    "label_propagation": (graphs.label_propagation, None),
    "community_detection": (graphs.community_detection, None),
    # logs
    "log_ingest": (logs.log_ingest, logs.LOG_INGEST_SQL),
    "log_quarantine": (logs.log_quarantine, logs.LOG_QUARANTINE_SQL),
    "log_hourly_user_counts": (logs.log_hourly_user_counts, logs.LOG_HOURLY_USER_COUNTS_SQL),
    "late_log_records": (logs.late_log_records, logs.LATE_LOG_RECORDS_SQL),
    "log_error_bursts": (logs.log_error_bursts, logs.LOG_ERROR_BURSTS_SQL),
    "log_error_timeouts": (logs.log_error_timeouts, logs.LOG_ERROR_TIMEOUTS_SQL),
    "user_event_type_bags": (logs.user_event_type_bags, logs.USER_EVENT_TYPE_BAGS_SQL),
    "socket_window_word_count": (logs.socket_window_word_count, logs.SOCKET_WINDOW_WORD_COUNT_SQL),
    "count_window_word_count": (logs.count_window_word_count, logs.COUNT_WINDOW_WORD_COUNT_SQL),
    # web server logs
    "access_log_parse": (weblogs.access_log_parse, weblogs.ACCESS_LOG_PARSE_SQL),
    "page_report": (weblogs.page_report, weblogs.PAGE_REPORT_SQL),
    "approx_daily_visitors": (weblogs.approx_daily_visitors, None),
    "visitor_sessions": (weblogs.visitor_sessions, weblogs.VISITOR_SESSIONS_SQL),
    # music
    "music_top_song": (music.music_top_song, music.MUSIC_TOP_SONG_SQL),
    "music_user_similarity": (music.music_user_similarity, music.MUSIC_USER_SIMILARITY_SQL),
    "music_user_communities": (music.music_user_communities, None),
    # documents and events
    "word_count": (documents.word_count, documents.WORD_COUNT_SQL),
    "conversation_transcript": (documents.conversation_transcript, documents.CONVERSATION_TRANSCRIPT_SQL),
    "hourly_event_stats": (events.hourly_event_stats, events.HOURLY_EVENT_STATS_SQL),
    "event_funnel_matches": (events.event_funnel_matches, None),
    "kmeans_embeddings": (ml.kmeans_embeddings, None),
    # decision support
    "tpch_q1": (tpch.tpch_q1, tpch.TPCH_Q1_SQL),
    "tpch_q3": (tpch.tpch_q3, tpch.TPCH_Q3_SQL),
    "tpch_q5": (tpch.tpch_q5, tpch.TPCH_Q5_SQL),
    "tpch_q6": (tpch.tpch_q6, tpch.TPCH_Q6_SQL),
    "tpch_q8": (tpch.tpch_q8, tpch.TPCH_Q8_SQL),
    "tpch_q10": (tpch.tpch_q10, tpch.TPCH_Q10_SQL),
    "tpch_q15": (tpch.tpch_q15, tpch.TPCH_Q15_SQL),
    "tpch_q18": (tpch.tpch_q18, tpch.TPCH_Q18_SQL),
}
