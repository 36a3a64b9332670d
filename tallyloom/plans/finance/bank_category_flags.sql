-- Six independent category flags per bank row from substring tests on its description.
SELECT row_seq,
       coalesce(contains(upper(description), 'SHOPIFY') AND contains(upper(description), 'PAYOUT'), false) AS is_payout,
       coalesce(contains(upper(description), 'SHOPIFY') AND contains(upper(description), 'REFUND'), false) AS is_refund,
       coalesce(contains(upper(description), 'GOOGLE') AND contains(upper(description), 'ADS'), false) AS is_google_ads,
       coalesce((contains(upper(description), 'FB') OR contains(upper(description), 'META')) AND contains(upper(description), 'ADS'), false) AS is_meta_ads,
       coalesce(contains(upper(description), 'KLAVIYO'), false) AS is_email_tool,
       coalesce(contains(upper(description), 'SWIFT XFER'), false) AS is_supplier
FROM bank_transactions
