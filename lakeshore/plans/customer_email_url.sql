-- Web address of the email's domain (text after the first '@').
SELECT email, 'https://www.' || string_split(email, '@')[2] AS domain FROM shop_customers
